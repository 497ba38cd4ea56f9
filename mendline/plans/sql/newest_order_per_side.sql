SELECT *
FROM {{lifecycle_orders}}
QUALIFY row_number() OVER (PARTITION BY contract_id, side ORDER BY created DESC NULLS LAST, id DESC) = 1
