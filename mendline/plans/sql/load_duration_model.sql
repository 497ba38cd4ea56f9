SELECT automation_name, count(*) AS runs,
       if(count(DISTINCT total_records) > 1, regr_intercept(seconds, total_records), NULL) AS base_seconds,
       if(count(DISTINCT total_records) > 1, regr_slope(seconds, total_records), NULL) AS seconds_per_record
FROM (SELECT *, date_diff('microsecond', start_date, end_date) / 1e6 AS seconds FROM run_ledger)
WHERE status = 'COMPLETED' AND end_date IS NOT NULL AND total_records IS NOT NULL
GROUP BY automation_name
