SELECT file_name, count(row_no) AS total_rows, count(*) FILTER (status = 'ATTIVO') AS active_rows,
       count(id) - active_rows AS inactive_rows, count(row_no) - count(id) AS unknown_rows,
       count(row_no) - count(DISTINCT contract_id) AS repeated_rows
FROM {{accepted_files}} LEFT JOIN {{intake_rows}} USING (file_name) LEFT JOIN crm_contract ON id = contract_id
GROUP BY file_name
