SELECT id, causale_cessazione__c, ordine_id, ordine_created_at FROM {{termination_reason_job}}
