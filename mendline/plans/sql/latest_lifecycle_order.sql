SELECT contract_id, id AS order_id, type AS order_type, status AS order_status, og_action__c, offertype__c,
       created_at
FROM {{lifecycle_orders}}
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY created DESC NULLS LAST, id DESC) = 1
