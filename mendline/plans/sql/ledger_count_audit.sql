SELECT run.id AS run_id, coalesce(passed_records, 0) AS stored_passed,
       coalesce(run.failed_records, 0) AS stored_failed,
       coalesce(execution_result.records_processed, 0) - counts.failed_records AS true_passed,
       counts.failed_records AS true_failed,
       CASE WHEN true_failed IS NULL THEN 'NO_EXECUTION'
            WHEN stored_passed = true_passed AND stored_failed = true_failed THEN 'AGREES'
            WHEN stored_passed = true_failed AND stored_failed = true_passed THEN 'SWAPPED'
            ELSE 'DIFFERS' END AS verdict
FROM run_ledger run
LEFT JOIN load_execution USING (execution_id, automation_name)
LEFT JOIN {{load_failure_counts}} counts USING (execution_id, automation_name)
WHERE status IN ('COMPLETED', 'PARTIAL_FAILURE', 'FAILURE')
