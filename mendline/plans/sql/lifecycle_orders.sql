-- Closing and reconnecting orders, once for each side on which they name a contract.
WITH placed AS (
    SELECT *, strftime(created, '%Y-%m-%dT%H:%M:%S.000+0000') AS created_at
    FROM {{timed_orders}}
    WHERE status IN ('COMPLETED', 'Completato', 'SUBMITTED', 'EXECUTION', 'Activated')
      AND (type IN ('CLOSE_CONTRACT', 'CONTRACT_RECONNECTION')
           OR type = 'CHANGE_CONSISTENCY' AND og_action__c = 'CEASE')
)
SELECT *
FROM (SELECT unnest(['TV', 'BB']) AS side, unnest([childcontracttv__c, childcontractbb__c]) AS contract_id, *
      FROM placed)
WHERE contract_id IS NOT NULL
