SELECT contract.id AS contract_id, status, recordtypename__c, kind.name AS record_type_name,
       (SELECT count(DISTINCT asset.id) FROM crm_asset asset
        WHERE childcontract__c = contract.id AND asset.status = 'ATTIVO') AS active_assets
FROM crm_contract contract LEFT JOIN crm_record_type kind ON kind.id = recordtypeid
WHERE recordtypename__c IS DISTINCT FROM kind.name
