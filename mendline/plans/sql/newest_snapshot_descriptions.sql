SELECT * EXCLUDE (age) FROM {{ranked_snapshots}} WHERE age = 1
