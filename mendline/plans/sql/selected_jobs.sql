-- The newest eligible job of each template and input.
SELECT template, job.id AS job_id, input_file_name, output_file_name,
       CASE template
           WHEN 'CONTRATTO' THEN concat(input_file_name, '||', cga, '||', output_file_name)
           WHEN 'SOAS' THEN concat(contract_code_tv, '#', work_order_number, '#SOAS#', output_file_name)
           ELSE concat(output_file_name, '#', ds_mode, '#',
                       replace(strftime(ds_date_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), '#', ds_id_cgs,
                       '#', contract_type, '#', tv_order_number, '#', bb_order_number, '#', hw_order_number,
                       '#', offer_type)
       END AS manifest_line,
       '2024-10-31-00-30/' || string_split(output_file_name, '/')[-1] AS target_path,
       source_key IN (SELECT object_key FROM {{documents}}) AS copied,
       source_key
FROM {{templated_jobs}} job LEFT JOIN doc_meta ON doc_meta.job_id = job.id
WHERE archival_status = 'READY' AND output_file_name <> '' AND start_date >= TIMESTAMP '2024-09-30 00:00:00'
  AND (template = 'CONTRATTO' OR template IS NOT NULL AND meta_id IS NOT NULL)
QUALIFY row_number()
    OVER (PARTITION BY template, input_file_name ORDER BY start_date DESC, job.id DESC, meta_id DESC) = 1
