SELECT asset_id AS id, 'CESSATO' AS status, 'Deleted' AS vlocity_cmt__provisioningstatus__c,
       newest.created_at AS vlocity_cmt__disconnectdate__c, 'Disconnect' AS vlocity_cmt__action__c
FROM {{lingering_assets}} asset
LEFT JOIN {{newest_order_per_side}} newest
    ON newest.contract_id = asset.contract_id AND newest.offertype__c = asset.offer
   AND newest.side = if(recordtypename__c = 'BB', 'BB', 'TV')
WHERE reason IS NULL
