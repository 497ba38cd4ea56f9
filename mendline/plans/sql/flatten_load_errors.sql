WITH pairs AS (
    SELECT execution_id, record, unnest(errors) AS error FROM {{log_elements}} WHERE good_record AND good_error
),
members AS (
    SELECT execution_id, record,
           json_keys(error) || json_keys(record) AS names,
           json_extract_string(error, '$.*') || json_extract_string(record, '$.*') AS texts
    FROM pairs
)
SELECT execution_id, record,
       [{'name': n, 'value': texts[list_position(names, n)]} FOR n IN list_sort(list_distinct(names))] AS fields
FROM members
