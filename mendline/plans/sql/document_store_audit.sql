WITH expected AS (
    SELECT source_key AS object_key, count(*) FILTER (archival_status = 'READY') AS ready_jobs
    FROM {{templated_jobs}}
    WHERE output_file_name <> ''
    GROUP BY ALL
),
present AS (SELECT object_key, octet_length(content) AS size_bytes FROM {{documents}})
SELECT object_key, if(size_bytes IS NULL, 'MISSING', 'EMPTY') AS finding, ready_jobs, size_bytes
FROM expected LEFT JOIN present USING (object_key)
WHERE ready_jobs > 0 AND coalesce(size_bytes, 0) = 0
UNION ALL
SELECT object_key, 'OWNERLESS', 0, size_bytes
FROM present ANTI JOIN expected USING (object_key)
WHERE object_key LIKE 'jobs/%'
