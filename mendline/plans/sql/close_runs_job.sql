WITH finished AS (
    SELECT run_id, execution_id, last_updated_at, coalesce(records_processed, 0) AS processed,
           failed_records AS failed, failed = 0 AND matches.execution_status = 'Successful' AS clean
    FROM {{match_run_executions}} matches
    JOIN load_execution USING (execution_id)
    JOIN {{load_failure_counts}} USING (execution_id)
    WHERE state = 'FINISHED'
)
SELECT * FROM run_ledger WHERE id NOT IN (SELECT run_id FROM finished)
UNION ALL
SELECT id, automation_name,
       CASE WHEN clean THEN 'COMPLETED' WHEN processed = failed THEN 'FAILURE' ELSE 'PARTIAL_FAILURE' END,
       start_date, last_updated_at, processed, processed - failed, if(clean, failed_records, failed), s3_file_name,
       if(clean, 'Successful', 'Failure at Appflow, please check the CSV'), finished.execution_id
FROM run_ledger JOIN finished ON run_id = id
