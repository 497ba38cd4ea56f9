WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY automation_name ORDER BY start_date, id) AS position,
           count(*) OVER (PARTITION BY automation_name) AS total
    FROM run_ledger
    WHERE status <> 'STARTED'
),
bad AS (
    SELECT *, position - row_number() OVER (PARTITION BY automation_name ORDER BY position) AS streak
    FROM ordered
    WHERE status IN ('Failed', 'FAILURE', 'PARTIAL_FAILURE')
)
SELECT automation_name, arg_min(id, position) AS first_run_id, arg_max(id, position) AS last_run_id,
       min(start_date) AS first_start, max(start_date) AS last_start, count(*) AS runs,
       bool_or(position = total) AS ongoing
FROM bad
GROUP BY automation_name, streak
HAVING count(*) >= 2
