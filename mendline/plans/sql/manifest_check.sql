SELECT template, job_id, manifest_line,
       CASE template WHEN 'CONTRATTO' THEN 3 WHEN 'DIGITAL' THEN 9 ELSE 4 END AS expected_fields,
       len(string_split(manifest_line, if(template = 'CONTRATTO', '||', '#')))::INT AS found_fields,
       contains(manifest_line, chr(10)) OR contains(manifest_line, chr(13)) AS has_line_break
FROM {{selected_jobs}}
WHERE found_fields <> expected_fields OR has_line_break
