SELECT record_id, count(DISTINCT execution_id) AS executions, count(*) AS error_entries,
       min(last_updated_at) AS first_refused, max(last_updated_at) AS last_refused,
       list_sort(list_distinct(list(code))) AS codes
FROM {{refusals}}
GROUP BY record_id
HAVING executions >= 2
