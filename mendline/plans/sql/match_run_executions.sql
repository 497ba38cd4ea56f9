SELECT run.id AS run_id, run.automation_name,
       if(coalesce(run.execution_id, '') = '', 'NEWEST', 'ID') AS matched_by, execution.execution_id,
       execution_status, execution_result.records_processed,
       CASE WHEN execution_status IS NULL THEN 'NOT_FOUND' WHEN execution_status = 'InProgress' THEN 'WAITING'
            ELSE 'FINISHED' END AS state
FROM run_ledger run
LEFT JOIN load_execution execution
    ON execution.automation_name = run.automation_name
   AND coalesce(run.execution_id, '') IN ('', execution.execution_id)
WHERE run.status = 'STARTED'
QUALIFY row_number() OVER (PARTITION BY run.id ORDER BY last_updated_at DESC, execution.execution_id DESC) = 1
