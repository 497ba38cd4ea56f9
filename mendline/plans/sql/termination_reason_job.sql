SELECT DISTINCT
    contract.id, 'BONIFICA DA IT' AS causale_cessazione__c, order_number__c, contract.status AS contract_status,
    recordtypename__c, data_cessazione_dt__c, data_richiesta_cessazione_dt__c, order_id AS ordine_id,
    order_type AS ordine_tipo, order_status AS ordine_status, created_at AS ordine_created_at,
    og_schedulateddate__c
FROM crm_contract contract
JOIN {{latest_lifecycle_order}} newest ON newest.contract_id = contract.id
JOIN crm_record_type kind ON kind.id = recordtypeid AND kind.name = newest.offertype__c
JOIN crm_order ON crm_order.id = order_id
WHERE contract.status = 'CESSATO' AND recordtypename__c IN ('BB', 'TV', 'MA')
  AND contract.causale_cessazione__c IS NULL
  AND order_type <> 'CONTRACT_RECONNECTION' AND order_status IN ('COMPLETED', 'Completato')
