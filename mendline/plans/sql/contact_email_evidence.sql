SELECT contract.id AS contract_id, contact.id AS contact_id_full, contact.id[:-4] AS contact_id,
       recordtypename__c, order_number__c, billing_id__c,
       billing.vlocity_cmt__billingemailaddress__c AS billing_email,
       count(DISTINCT billing_email) OVER (PARTITION BY contact.id) AS candidate_emails
FROM crm_contract contract
JOIN crm_account billing ON billing.id = billing_id__c
JOIN crm_account customer ON customer.id = billing.parentid
JOIN crm_contact contact ON contact.id = customer.vlocity_cmt__personcontactid__c
WHERE status = 'ATTIVO' AND recordtypename__c IN ('TV', 'BB', 'MA') AND email IS NULL
  AND billing.vlocity_cmt__billdeliverymethod__c = 'ELETTRONICO' AND billing_email IS NOT NULL
