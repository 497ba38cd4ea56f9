SELECT put_id, put_time, file_name, sender, size_bytes,
       CASE WHEN sender IS NULL THEN 'ERROR: Invalid file name format. Expected <prefix>'
            WHEN named_time IS NULL THEN 'ERROR: Invalid datetime in file name'
            WHEN NOT dated_today THEN left('ERROR: File date must match today''s date (' || put_time::DATE, 50)
            WHEN NOT header_ok THEN 'ERROR: CSV must have ''contractid'' column'
            WHEN data_rows > 500 THEN 'ERROR: Row count ' || data_rows || ' exceeds limit 500'
            ELSE 'UPLOADED' END AS job_status,
       if(job_status = 'UPLOADED', data_rows, 0) AS total_rows
FROM {{intake_file_faults}} JOIN {{uploaded_files}} USING (put_id, file_name)
