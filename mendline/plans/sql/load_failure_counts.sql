WITH entries AS (
    SELECT execution_id, count(*) AS entries, count(DISTINCT record) AS records
    FROM {{flatten_load_errors}}
    GROUP BY ALL
),
logs AS (
    SELECT split_part(object_key, '/', 1) AS execution_id, count(DISTINCT object_key) AS objects
    FROM stored_object
    WHERE bucket_name = 'errors'
    GROUP BY ALL
)
SELECT execution_id, automation_name, coalesce(objects, 0) AS log_objects,
       coalesce(entries.entries, 0) AS error_entries, coalesce(records, 0) AS failed_records
FROM load_execution LEFT JOIN logs USING (execution_id) LEFT JOIN entries USING (execution_id)
