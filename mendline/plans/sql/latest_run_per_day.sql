SELECT automation_name, start_date::DATE AS run_day, id AS run_id, start_date, status, total_records,
       count(*) OVER (PARTITION BY automation_name, run_day) AS runs
FROM run_ledger
QUALIFY row_number() OVER (PARTITION BY automation_name, run_day ORDER BY start_date DESC, id DESC) = 1
