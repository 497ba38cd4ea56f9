SELECT template, job_id, source_key, target_path,
       (ntile(8) OVER (PARTITION BY template ORDER BY job_id))::INT AS batch_no,
       count(DISTINCT source_key) OVER (PARTITION BY template, target_path) > 1 AS name_clash
FROM {{selected_jobs}}
