WITH contents AS (
    SELECT put_id, bool_or(record_no = 0 AND contains(lower(contract_id), 'contractid')) AS header_ok,
           count(*) FILTER (record_no > 0 AND contract_id <> '') AS data_rows,
           count(DISTINCT contract_id) FILTER (record_no > 0 AND contract_id <> '') AS distinct_ids
    FROM {{uploaded_records}}
    GROUP BY put_id
)
SELECT put_id, file_name,
       CASE WHEN regexp_full_match(file_name, '(?s).+_[0-9]{4}(_[0-9]{2}){4}\.csv') THEN file_name[:-22] END
           AS sender,
       CASE WHEN sender IS NOT NULL THEN try_strptime(file_name[-20:-5], '%Y_%m_%d_%H_%M') END AS named_time,
       coalesce(named_time::DATE = put_time::DATE, false) AS dated_today, body IS NOT NULL AS readable,
       coalesce(header_ok, false) AS header_ok, data_rows, distinct_ids
FROM {{uploaded_files}} LEFT JOIN contents USING (put_id)
