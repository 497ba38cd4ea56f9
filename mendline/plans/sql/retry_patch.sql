SELECT automation_name, record_id, count(DISTINCT execution_id) AS refused_executions,
       first(execution_id ORDER BY last_updated_at DESC, execution_id DESC) AS last_execution_id
FROM {{refusals}} JOIN {{patched_records}} USING (automation_name, record_id)
GROUP BY ALL
