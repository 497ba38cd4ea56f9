-- Each intake upload with its text, null unless it is UTF-8.
SELECT DISTINCT put_id, put_time, string_split(object_key, '/')[-1] AS file_name, try(decode(content)) AS body,
                octet_length(content) AS size_bytes
FROM stored_object
WHERE bucket_name = 'intake'
