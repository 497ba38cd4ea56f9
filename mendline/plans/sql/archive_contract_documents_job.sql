SELECT * EXCLUDE (template, source_key) FROM {{selected_jobs}} WHERE template = 'CONTRATTO'
