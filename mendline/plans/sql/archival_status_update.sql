WITH sent AS {{archive_contract_documents_job}},
judged AS (
    SELECT *, CASE WHEN archival_status IS DISTINCT FROM 'READY' OR NOT EXISTS (FROM sent WHERE copied) THEN NULL
                   WHEN output_file_name IN (SELECT output_file_name FROM sent WHERE copied) THEN 'ARCHIVED'
                   WHEN output_file_name IN (SELECT output_file_name FROM sent) THEN NULL
                   WHEN input_file_name IN (SELECT input_file_name FROM sent) THEN 'ARCHIVAL SKIPPED'
              END AS new_status
    FROM doc_job
)
SELECT id, coalesce(new_status, archival_status) AS archival_status,
       if(new_status IS NULL, archival_time, TIMESTAMP '2024-10-30 23:30:00') AS archival_time,
       new_status IS NOT NULL AS changed
FROM judged
