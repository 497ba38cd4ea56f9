SELECT DISTINCT output_file_name, source_key, if(content IS NULL, 'MISSING', 'COPIED') AS outcome,
                octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM {{templated_jobs}} LEFT JOIN {{documents}} ON object_key = source_key
WHERE archival_status = 'READY' AND output_file_name <> ''
