-- The patched tables set against the stored ones, column by column.
WITH compared(automation_name, table_name, record_id, column_name, old_value, new_value) AS (
    SELECT 'asset_activation_date_updater', 'crm_asset', id, 'vlocity_cmt__activationdate__c',
           was.vlocity_cmt__activationdate__c, patched.vlocity_cmt__activationdate__c
    FROM crm_asset was JOIN {{apply_activation_patch}} patched USING (id)
    UNION
    SELECT 'asset_product_termination_updater', 'crm_asset', id,
           unnest(['status', 'vlocity_cmt__provisioningstatus__c',
                   'vlocity_cmt__disconnectdate__c', 'vlocity_cmt__action__c']),
           unnest([was.status, was.vlocity_cmt__provisioningstatus__c,
                   was.vlocity_cmt__disconnectdate__c, was.vlocity_cmt__action__c]),
           unnest([ended.status, ended.vlocity_cmt__provisioningstatus__c,
                   ended.vlocity_cmt__disconnectdate__c, ended.vlocity_cmt__action__c])
    FROM crm_asset was JOIN {{apply_termination_patch}} ended USING (id)
    UNION
    SELECT 'contact_email_updater', 'crm_contact', id, 'email', was.email, patched.email
    FROM crm_contact was JOIN {{apply_email_patch}} patched USING (id)
    UNION
    SELECT 'contract_termination_reason_updater', 'crm_contract', id, 'causale_cessazione__c',
           was.causale_cessazione__c, explained.causale_cessazione__c
    FROM crm_contract was JOIN {{apply_reason_patch}} explained USING (id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
