SELECT id,
       array_to_string(
           [if(regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
            FOR cell IN [id, parentid, vlocity_cmt__billdeliverymethod__c, vlocity_cmt__billingemailaddress__c]],
           ',') AS csv_record,
       nullif(vlocity_cmt__billingemailaddress__c, '') AS billing_email
FROM crm_account
