SELECT execution_id,
       json_object(
           'executionId', execution_id,
           'executionStatus', execution_status,
           'lastUpdatedAt', replace(strftime(last_updated_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''),
           'executionResult', CASE WHEN execution_result IS NOT NULL
                                   THEN json_object('recordsProcessed', execution_result.records_processed) END
       )::VARCHAR AS message
FROM load_execution
WHERE execution_status <> 'InProgress'
