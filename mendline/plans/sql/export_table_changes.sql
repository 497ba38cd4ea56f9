WITH ranked AS {{ranked_snapshots}},
listed AS (
    SELECT DISTINCT instance, age, entry ->> 'table_schema' AS table_schema, entry ->> 'table_name' AS table_name
    FROM (SELECT instance, age, unnest(json_extract(body, '$.tables[*]')) AS entry FROM ranked WHERE age <= 2)
)
SELECT listed.instance, newest.snapshot_arn, previous.snapshot_arn AS previous_arn, table_schema, table_name,
       if(listed.age = 1, 'ADDED', 'DROPPED') AS change
FROM listed
JOIN ranked newest ON newest.instance = listed.instance AND newest.age = 1
JOIN ranked previous ON previous.instance = listed.instance AND previous.age = 2
WHERE table_schema IN ('crm', 'doc') AND table_name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY listed.instance, table_schema, table_name) = 1
