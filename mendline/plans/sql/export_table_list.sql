WITH listed AS (
    SELECT DISTINCT instance, entry ->> 'table_schema' AS table_schema, entry ->> 'table_name' AS table_name
    FROM (SELECT instance, unnest(json_extract(body, '$.tables[*]')) AS entry
          FROM {{newest_snapshot_descriptions}})
)
SELECT instance, (row_number() OVER (PARTITION BY instance ORDER BY table_schema, table_name))::INT AS list_no,
       concat_ws('.', 'postgres', table_schema, table_name) AS qualified_name
FROM listed
WHERE table_schema IN ('crm', 'doc') AND table_name IS NOT NULL
