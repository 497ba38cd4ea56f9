-- Each built-in rule's records, with their patch rows, and whether these conflict or change something.
WITH proposals(automation_name, record_id, proposal) AS (
    SELECT 'asset_activation_date_updater', assetid, date_to_update FROM {{activation_date_patch}}
    UNION ALL SELECT 'asset_product_termination_updater', id, status FROM {{asset_termination_job}}
    UNION ALL SELECT 'contact_email_updater', id, email_to_update FROM {{contact_email_job}}
    UNION ALL SELECT 'contract_termination_reason_updater', id, causale_cessazione__c
              FROM {{termination_reason_patch}}
)
SELECT automation_name, record_id, count(*) AS patch_rows, count(DISTINCT proposal) > 1 AS refused,
       count(DISTINCT proposal) = 1 AS changed
FROM proposals
GROUP BY ALL
