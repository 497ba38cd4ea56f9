WITH days AS (
    SELECT automation_name, start_date::DATE AS run_day, count(*) AS runs,
           count(*) FILTER (status = 'COMPLETED') AS completed,
           count(*) FILTER (status IN ('PARTIAL_FAILURE', 'FAILURE', 'Failed')) AS troubled,
           count(*) FILTER (status = 'SKIPPED') AS skipped, count(*) FILTER (status = 'STARTED') AS still_open,
           coalesce(sum(total_records), 0)::BIGINT AS total_records,
           coalesce(sum(failed_records), 0)::BIGINT AS failed_records
    FROM run_ledger
    GROUP BY 1, 2
)
SELECT *, (SELECT sum(past.failed_records) / nullif(sum(past.total_records), 0)
           FROM days past
           WHERE past.automation_name = days.automation_name
             AND past.run_day BETWEEN days.run_day - 6 AND days.run_day) AS failed_share_7d
FROM days
