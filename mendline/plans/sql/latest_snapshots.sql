SELECT * EXCLUDE (body) FROM {{newest_snapshot_descriptions}}
