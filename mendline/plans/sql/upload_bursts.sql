WITH spaced AS (
    SELECT *, put_time > lag(put_time) OVER (PARTITION BY sender ORDER BY put_time) + INTERVAL 30 MINUTE AS opens
    FROM {{intake_verdicts}}
    WHERE job_status = 'UPLOADED'
)
SELECT sender, min(put_time) AS first_put, max(put_time) AS last_put, count(*) AS uploads,
       sum(total_rows)::BIGINT AS total_rows
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sender ORDER BY put_time) AS burst FROM spaced)
GROUP BY sender, burst
