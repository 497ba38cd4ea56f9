SELECT id AS job_id, job.template,
       CASE WHEN job.template IS NULL THEN 'NO_TEMPLATE'
            WHEN coalesce(job.output_file_name, '') = '' THEN 'NO_OUTPUT'
            WHEN start_date IS NULL OR start_date < TIMESTAMP '2024-09-30 00:00:00' THEN 'OUT_OF_WINDOW'
            WHEN job.template <> 'CONTRATTO' AND NOT EXISTS (FROM doc_meta WHERE doc_meta.job_id = id)
                THEN 'NO_DETAILS'
            WHEN copied IS NULL THEN 'SUPERSEDED'
            WHEN NOT copied THEN 'SOURCE_MISSING'
            ELSE 'DUE' END AS state,
       (DATE '2024-10-30' - start_date::DATE)::INT AS age_days
FROM {{templated_jobs}} job LEFT JOIN {{selected_jobs}} chosen ON chosen.job_id = id
WHERE archival_status = 'READY'
