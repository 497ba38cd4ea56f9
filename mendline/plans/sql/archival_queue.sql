SELECT template, input_file_name, last(id ORDER BY start_date, id) AS job_id,
       last(output_file_name ORDER BY start_date, id) AS output_file_name, count(*) - 1 AS superseded
FROM {{templated_jobs}} job
WHERE archival_status = 'READY' AND job.output_file_name <> '' AND start_date >= TIMESTAMP '2024-09-30 00:00:00'
  AND (template = 'CONTRATTO' OR template IS NOT NULL AND id IN (SELECT doc_meta.job_id FROM doc_meta))
GROUP BY template, input_file_name
