SELECT contract_id, put_time::DATE AS upload_day, count(DISTINCT file_name) AS files, count(*) AS requests,
       count(DISTINCT new_price) AS distinct_prices, last(file_name ORDER BY put_id, row_no) AS last_file_name,
       last(new_price ORDER BY put_id, row_no) AS last_price
FROM {{intake_rows}} JOIN {{uploaded_files}} USING (put_id, file_name)
GROUP BY 1, 2
HAVING files >= 2
