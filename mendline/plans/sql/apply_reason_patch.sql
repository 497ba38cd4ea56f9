SELECT contract.id, status,
       coalesce(patch.causale_cessazione__c, contract.causale_cessazione__c) AS causale_cessazione__c,
       patch.id IS NOT NULL AS patched
FROM crm_contract contract LEFT JOIN {{termination_reason_patch}} patch ON patch.id = contract.id
