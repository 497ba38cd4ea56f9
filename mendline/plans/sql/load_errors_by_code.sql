SELECT execution_id, [f.value FOR f IN fields IF f.name = 'code'][1] AS code, count(*) AS error_entries,
       count(DISTINCT record) AS failed_records
FROM {{flatten_load_errors}}
GROUP BY 1, 2
