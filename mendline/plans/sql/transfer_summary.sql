WITH requested AS (
    SELECT template, source_key FROM {{selected_jobs}} UNION ALL SELECT 'CGA', source_key FROM {{selected_terms}}
)
SELECT template, '2024-10-31-00-30' AS folder, 'index.csv' AS metadata_file, count(*) AS total_files_requested,
       count(object_key) AS files_transferred,
       coalesce(list(source_key ORDER BY source_key) FILTER (object_key IS NULL), []) AS failed_files
FROM requested LEFT JOIN {{documents}} ON object_key = source_key
GROUP BY template
