SELECT date_trunc('hour', put_time) AS hour_start, count(*) FILTER (job_status = 'UPLOADED') AS accepted,
       count(*) FILTER (job_status <> 'UPLOADED') AS rejected, sum(total_rows)::BIGINT AS total_rows,
       sum(size_bytes)::BIGINT AS total_bytes
FROM {{intake_verdicts}}
GROUP BY 1
