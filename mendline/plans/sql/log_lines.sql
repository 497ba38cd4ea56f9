-- The lines of the current error logs. A good one has an array of objects in errorDetails.
WITH lines AS (
    SELECT split_part(object_key, '/', 1) AS execution_id, object_key,
           unnest(string_split(decode(content), chr(10))) AS line
    FROM {{current_objects}}
    WHERE bucket_name = 'errors'
)
SELECT *, try_cast(line AS JSON) AS parsed, json_extract(parsed, '$.errorDetails[*]') AS details,
       coalesce(json_type(parsed, '$.errorDetails') = 'ARRAY'
                AND len([d FOR d IN details IF json_type(d) IS DISTINCT FROM 'OBJECT']) = 0, false) AS good
FROM lines
