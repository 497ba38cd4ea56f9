SELECT object_key, content FROM {{current_objects}} WHERE bucket_name = 'documents'
