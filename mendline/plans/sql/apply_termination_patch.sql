SELECT DISTINCT
    asset.id,
    coalesce(patch.status, asset.status) AS status,
    coalesce(patch.vlocity_cmt__provisioningstatus__c, asset.vlocity_cmt__provisioningstatus__c)
        AS vlocity_cmt__provisioningstatus__c,
    coalesce(patch.vlocity_cmt__disconnectdate__c, asset.vlocity_cmt__disconnectdate__c)
        AS vlocity_cmt__disconnectdate__c,
    coalesce(patch.vlocity_cmt__action__c, asset.vlocity_cmt__action__c) AS vlocity_cmt__action__c,
    patch.id IS NOT NULL AS patched
FROM crm_asset asset LEFT JOIN (SELECT DISTINCT * FROM {{asset_termination_job}}) patch ON patch.id = asset.id
