SELECT id AS run_id, automation_name, total_records,
       date_diff('microsecond', start_date, TIMESTAMP '2024-10-30 23:30:00') / 1e6 AS open_seconds,
       if(on_line > 0, on_line, 3600) AS expected_seconds, if(on_line > 0, 'FITTED', 'DEFAULT') AS basis
FROM (
    SELECT *, base_seconds + seconds_per_record * total_records AS on_line
    FROM run_ledger LEFT JOIN {{load_duration_model}} USING (automation_name)
)
WHERE status = 'STARTED' AND open_seconds > 3 * expected_seconds
