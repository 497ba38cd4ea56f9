SELECT terms.config_name, partner.config_value AS cga_version, terms.config_value AS file_name,
       concat(string_split(terms.config_name, '_')[2], '/', file_name) AS output_file_name,
       concat(cga_version, '|', file_name) AS manifest_line,
       '2024-10-31-00-30/' || string_split(output_file_name, '/')[-1] AS target_path,
       if(output_file_name LIKE '/%', '', 'terms/') || output_file_name AS source_key
FROM doc_config terms LEFT JOIN doc_config partner ON partner.config_name = terms.config_name || '_version'
WHERE terms.active AND terms.created_date::DATE = DATE '2024-10-30'
  AND contains(terms.config_name, 'CGA') AND NOT contains(terms.config_name, 'version')
