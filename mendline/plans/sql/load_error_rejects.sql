SELECT execution_id, object_key, 'BAD_LINE' AS reason, line AS raw_text
FROM {{log_lines}}
WHERE NOT good AND regexp_matches(line, '[^\t-\r\x{85}\pZ]')
  AND NOT (json_type(parsed) IS NOT DISTINCT FROM 'OBJECT'
           AND coalesce(json_type(parsed, '$.errorDetails'), 'NULL') = 'NULL')
UNION ALL
SELECT execution_id, object_key, if(good_record, 'BAD_ERROR', 'BAD_RECORD'), if(good_record, error, record)
FROM {{log_elements}}
WHERE record NOT IN ('', 'null') AND NOT (good_record AND good_error)
