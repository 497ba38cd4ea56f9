WITH claimed AS (
    SELECT matched.*, last_updated_at < run.start_date AS too_early,
           count(*) OVER (PARTITION BY matched.execution_id) AS open_runs,
           (SELECT count(*) FROM run_ledger other
            WHERE other.status IN ('COMPLETED', 'PARTIAL_FAILURE', 'FAILURE')
              AND other.automation_name = matched.automation_name
              AND other.execution_id = matched.execution_id) AS closed_runs
    FROM {{match_run_executions}} matched
    JOIN run_ledger run ON run.id = run_id
    JOIN load_execution execution ON execution.execution_id = matched.execution_id
    WHERE state = 'FINISHED'
)
SELECT run_id, automation_name, execution_id, matched_by, open_runs, closed_runs,
       CASE WHEN too_early THEN 'ENDED_BEFORE_RUN' WHEN closed_runs > 0 THEN 'CLOSED_ANOTHER' ELSE 'SHARED' END AS doubt
FROM claimed
WHERE too_early OR open_runs + closed_runs > 1
