SELECT bucket_name, prefix, count(*) AS objects, sum(octet_length(content))::BIGINT AS total_bytes,
       min(object_key) AS first_key, max(put_time) AS last_put_time
FROM (SELECT *, unnest([left(object_key, n) FOR n IN range(length(object_key) + 1)
                        IF n = 0 OR object_key[n] = '/']) AS prefix
      FROM {{current_objects}})
GROUP BY bucket_name, prefix
