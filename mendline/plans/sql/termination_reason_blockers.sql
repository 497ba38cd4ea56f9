SELECT contract.id AS contract_id, order_id,
       CASE WHEN kind.id IS NULL THEN 'NO_RECORD_TYPE'
            WHEN order_id IS NULL THEN 'NO_ORDER'
            WHEN order_type = 'CONTRACT_RECONNECTION' THEN 'RECONNECTED'
            WHEN order_status NOT IN ('COMPLETED', 'Completato') THEN 'UNFINISHED'
            ELSE 'OFFER_MISMATCH' END AS blocker
FROM crm_contract contract
LEFT JOIN crm_record_type kind ON kind.id = recordtypeid
LEFT JOIN {{latest_lifecycle_order}} newest ON newest.contract_id = contract.id
WHERE status = 'CESSATO' AND recordtypename__c IN ('BB', 'TV', 'MA') AND causale_cessazione__c IS NULL
  AND contract.id NOT IN (SELECT id FROM {{termination_reason_job}})
