SELECT put_id, (row_number() OVER (PARTITION BY put_id ORDER BY record_no))::INT AS row_no, file_name,
       contract_id, nullif(cells[2], '') AS new_price, nullif(cells[3], '') AS note
FROM {{accepted_files}} JOIN {{uploaded_records}} USING (put_id)
WHERE record_no > 0 AND contract_id <> ''
