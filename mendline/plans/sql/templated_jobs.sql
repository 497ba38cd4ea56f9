-- Jobs with their template and the key of their document.
SELECT *, CASE WHEN description LIKE 'SIL%' THEN 'CONTRATTO' WHEN description LIKE 'Apollo%' THEN 'DIGITAL'
               WHEN description LIKE 'Report%' THEN 'SOAS' END AS template,
       if(output_file_name LIKE '/%', '', 'jobs/') || output_file_name AS source_key
FROM doc_job
