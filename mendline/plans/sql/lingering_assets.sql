-- Active asset rows of ceased contracts, with the reason if they stay active.
SELECT asset.id AS asset_id, contract.id AS contract_id, productcode, rootproductspec__c, recordtypename__c,
       kind.name AS offer,
       CASE WHEN kind.id IS NULL THEN 'NO_RECORD_TYPE'
            WHEN coalesce(recordtypename__c, '') NOT IN ('TV', 'MA', 'BB') THEN 'CONTRACT_TYPE'
            WHEN productcode IS NULL THEN 'NO_PRODUCT'
            WHEN contains(productcode, 'PENAL')
              OR productcode IN ('EXIT_FEE_TV', 'COSTI_DI_DISATTIVAZIONE_TV', 'COSTI_DI_CESSAZIONE_BB',
                                 'COSTI_DI_MIGRAZIONE_BB', 'COSTI_RIATTIVAZIONE_BB') THEN 'FEE'
            WHEN recordtypename__c = 'BB' AND rootproductspec__c IS DISTINCT FROM 'TELCO' THEN 'OTHER_LINE'
            WHEN recordtypename__c <> 'BB' AND rootproductspec__c IN ('TELCO', 'LLAMA') THEN 'OTHER_LINE'
       END AS reason
FROM crm_asset asset
JOIN crm_contract contract ON contract.id = childcontract__c AND contract.status = 'CESSATO'
LEFT JOIN crm_record_type kind ON kind.id = recordtypeid
WHERE asset.status = 'ATTIVO'
