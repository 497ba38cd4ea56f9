SELECT automation_name,
       CASE WHEN count(record_id) = 0 THEN 'SKIPPED' WHEN NOT bool_or(refused) THEN 'COMPLETED'
            WHEN bool_and(refused) THEN 'FAILURE' ELSE 'PARTIAL_FAILURE' END AS status,
       coalesce(sum(patch_rows), 0)::BIGINT AS total_records,
       sum(if(refused, 0, patch_rows))::BIGINT AS passed_records,
       (sum(patch_rows) FILTER (refused))::BIGINT AS failed_records,
       count(*) FILTER (changed) AS changed_records
FROM {{built_in_rules}} LEFT JOIN {{patched_records}} USING (automation_name)
GROUP BY automation_name
