SELECT *
FROM stored_object
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY put_id DESC) = 1
