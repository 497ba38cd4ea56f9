WITH links(link, id, value, found) AS (
    SELECT 'crm_asset.childcontract__c', id, childcontract__c,
           childcontract__c IN (SELECT id FROM crm_contract) FROM crm_asset
    UNION SELECT 'crm_contract.recordtypeid', id, recordtypeid,
                 recordtypeid IN (SELECT id FROM crm_record_type) FROM crm_contract
    UNION SELECT 'crm_contract.billing_id__c', id, billing_id__c,
                 billing_id__c IN (SELECT id FROM crm_account) FROM crm_contract
    UNION SELECT 'crm_order.childcontracttv__c', id, childcontracttv__c,
                 childcontracttv__c IN (SELECT id FROM crm_contract) FROM crm_order
    UNION SELECT 'crm_order.childcontractbb__c', id, childcontractbb__c,
                 childcontractbb__c IN (SELECT id FROM crm_contract) FROM crm_order
    UNION SELECT 'crm_account.parentid', id, parentid, parentid IN (SELECT id FROM crm_account) FROM crm_account
    UNION SELECT 'crm_account.vlocity_cmt__personcontactid__c', id, vlocity_cmt__personcontactid__c,
                 vlocity_cmt__personcontactid__c IN (SELECT id FROM crm_contact) FROM crm_account
),
names AS (
    SELECT unnest(['crm_asset.childcontract__c', 'crm_contract.recordtypeid', 'crm_contract.billing_id__c',
                   'crm_order.childcontracttv__c', 'crm_order.childcontractbb__c', 'crm_account.parentid',
                   'crm_account.vlocity_cmt__personcontactid__c']) AS link
)
SELECT link, count(id) AS records, count(id) - count(value) AS null_references,
       count(value) FILTER (NOT found) AS broken_references,
       count(DISTINCT value) FILTER (NOT found) AS missing_targets
FROM names LEFT JOIN links USING (link)
GROUP BY link
