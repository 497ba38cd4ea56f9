SELECT DISTINCT
    id, coalesce(date_to_update, vlocity_cmt__activationdate__c) AS vlocity_cmt__activationdate__c,
    CASE WHEN assetid IS NULL THEN 'UNTOUCHED' WHEN date_to_update IS NULL THEN 'NO_VALUE' ELSE 'UPDATED' END
        AS outcome
FROM crm_asset LEFT JOIN {{activation_date_patch}} ON assetid = id
