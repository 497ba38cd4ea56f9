WITH logged AS (
    SELECT DISTINCT split_part(object_key, '/', 1) AS execution_id FROM stored_object WHERE bucket_name = 'errors'
)
SELECT execution_id, 'failed_records_' || execution_id || '.csv' AS file_name,
       coalesce(list_sort(list_distinct(flatten(list([f.name FOR f IN fields])))), []) AS header,
       count(record) AS row_count,
       coalesce(sum(len([f FOR f IN fields IF f.value <> ''])), 0)::BIGINT AS filled_cells
FROM logged LEFT JOIN {{flatten_load_errors}} USING (execution_id)
GROUP BY execution_id
