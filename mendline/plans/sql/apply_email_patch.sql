SELECT contact.id,
       if(count(DISTINCT email_to_update) = 1, min(email_to_update), contact.email) AS email,
       CASE count(DISTINCT email_to_update) WHEN 0 THEN 'UNTOUCHED' WHEN 1 THEN 'UPDATED' ELSE 'CONFLICT' END
           AS outcome,
       count(patch.id) AS patch_rows
FROM crm_contact contact LEFT JOIN {{contact_email_job}} patch ON patch.id = contact.id
GROUP BY contact.id, contact.email
