-- The CSV records of the uploads. A token is a cell with the comma or line end after it.
WITH files AS (
    SELECT put_id, regexp_extract_all(body || chr(10), '("(?:[^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM {{uploaded_files}}
),
tokens AS (SELECT put_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM files),
cells AS (
    SELECT put_id, position, regexp_replace(token, '(,|\r?\n)\z', '') AS raw,
           if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS cell,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY put_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS record_no
    FROM tokens
)
SELECT *, regexp_replace(cells[1], '\A[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g') AS contract_id
FROM (SELECT put_id, record_no, list(cell ORDER BY position) AS cells FROM cells GROUP BY put_id, record_no)
