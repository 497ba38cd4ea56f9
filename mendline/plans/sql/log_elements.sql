-- The elements of the good log lines, and whether their record and their error can be read.
SELECT execution_id, object_key, element ->> 'record' AS record, element ->> 'error' AS error,
       json_extract(try_cast(error AS JSON), '$[*]') AS errors,
       coalesce(json_type(element, '$.record') = 'VARCHAR'
                AND json_type(try_cast(record AS JSON)) = 'OBJECT', false) AS good_record,
       coalesce(json_type(element, '$.error') = 'VARCHAR' AND json_type(try_cast(error AS JSON)) = 'ARRAY'
                AND len([e FOR e IN errors IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0, false) AS good_error
FROM (SELECT execution_id, object_key, unnest(details) AS element FROM {{log_lines}} WHERE good)
