SELECT * FROM {{termination_reason_patch}} ORDER BY id LIMIT 5
