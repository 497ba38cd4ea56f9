SELECT DISTINCT
    asset.id AS assetid, productcode, order_number__c AS order_number, asset.status AS asset_status,
    vlocity_cmt__activationdate__c AS asset_activ_date, startdate AS contract_startdate,
    createddate AS asset_createddate, kind.name AS recordtypename,
    CASE WHEN created IS NOT NULL AND started IS NOT NULL
         THEN strftime(greatest(created, started), '%Y-%m-%d') END AS date_to_update,
    '2024-10-30 23:30' AS update_time
FROM {{timed_assets}} asset
JOIN {{timed_contracts}} contract ON contract.id = childcontract__c AND contract.status = 'ATTIVO'
JOIN crm_record_type kind ON kind.id = recordtypeid AND kind.name IN ('TV', 'MA', 'BB')
WHERE asset.status = 'ATTIVO' AND vlocity_cmt__activationdate__c IS NULL
  AND NOT (created IS NULL AND started IS NOT NULL)
