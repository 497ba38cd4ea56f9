SELECT file_name, max(put_id) AS put_id FROM {{intake_verdicts}} WHERE job_status = 'UPLOADED' GROUP BY file_name
