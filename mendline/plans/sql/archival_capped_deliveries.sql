SELECT job_id, earlier // 100 + 1 AS delivery_no, (earlier % 100 + 1)::INT AS line_no, manifest_line
FROM (SELECT *, row_number() OVER (ORDER BY input_file_name NULLS LAST) - 1 AS earlier
      FROM {{archive_contract_documents_job}})
