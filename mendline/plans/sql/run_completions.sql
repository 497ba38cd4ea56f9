SELECT id AS run_id, automation_name, execution_id, execution_status,
       floor(date_diff('microsecond', start_date, last_updated_at) / 1000)::BIGINT AS duration_ms,
       total_records - execution_result.records_processed AS unprocessed
FROM run_ledger JOIN load_execution USING (automation_name, execution_id)
WHERE status = 'STARTED' AND execution_id <> '' AND execution_status <> 'InProgress'
