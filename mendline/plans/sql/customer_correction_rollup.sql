WITH findings(kind, contract_id, record_id) AS (
    SELECT 'date', childcontract__c, id FROM crm_asset WHERE id IN (SELECT assetid FROM {{activation_date_patch}})
    UNION SELECT 'end', childcontract__c, id FROM crm_asset WHERE id IN (SELECT id FROM {{asset_termination_job}})
    UNION SELECT 'email', contract_id, contract_id FROM {{contact_email_evidence}}
    UNION SELECT 'reason', id, id FROM {{termination_reason_patch}}
)
SELECT customer.id AS customer_id,
       count(*) FILTER (kind = 'date') AS assets_to_date, count(*) FILTER (kind = 'end') AS assets_to_terminate,
       count(*) FILTER (kind = 'email') AS email_contracts, count(*) FILTER (kind = 'reason') AS reason_contracts,
       count(DISTINCT contract_id) AS contracts_affected
FROM findings
JOIN crm_contract contract ON contract.id = contract_id
LEFT JOIN crm_account billing ON billing.id = billing_id__c
LEFT JOIN crm_account customer ON customer.id = billing.parentid
GROUP BY ALL
