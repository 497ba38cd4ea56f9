WITH times(table_name, id, column_name, raw_value, parsed) AS (
    SELECT 'crm_asset', id, 'createddate', createddate, created FROM {{timed_assets}}
    UNION SELECT 'crm_contract', id, 'startdate', startdate, started FROM {{timed_contracts}}
    UNION SELECT 'crm_order', id, 'createddate', createddate, created FROM {{timed_orders}}
)
SELECT table_name, id, column_name, raw_value,
       CASE regexp_replace(raw_value, '[0-9]', '9', 'g')
           WHEN '' THEN 'EMPTY' WHEN '9999-99-99 99:99:99' THEN 'NO_SUCH_TIME' ELSE 'WRONG_FORM' END AS fault
FROM times
WHERE raw_value IS NOT NULL AND parsed IS NULL
