-- The error entries of known executions whose record has a text Id.
SELECT execution_id, automation_name, last_updated_at, record ->> 'Id' AS record_id,
       [f.value FOR f IN fields IF f.name = 'code'][1] AS code
FROM {{flatten_load_errors}} JOIN load_execution USING (execution_id)
WHERE json_type(try_cast(record AS JSON), '$.Id') = 'VARCHAR'
