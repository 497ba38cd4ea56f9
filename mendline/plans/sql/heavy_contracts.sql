SELECT childcontract__c AS contract_id, count(*) AS asset_rows
FROM crm_asset
WHERE childcontract__c IS NOT NULL
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(childcontract__c) FROM crm_asset)
