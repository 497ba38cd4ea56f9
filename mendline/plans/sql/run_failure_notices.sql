SELECT id AS run_id, automation_name, status, if(status = 'Failed', 'RULE', 'LOAD') AS stage,
       coalesce(end_date, start_date) AS failed_at, execution_id, failed_records, stack_trace AS message
FROM run_ledger
WHERE status IN ('Failed', 'PARTIAL_FAILURE', 'FAILURE')
