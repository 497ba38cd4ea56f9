WITH RECURSIVE ties AS (
    SELECT DISTINCT unnest([childcontracttv__c, childcontractbb__c]) AS here,
                    unnest([childcontractbb__c, childcontracttv__c]) AS there
    FROM crm_order
    WHERE childcontracttv__c IN (SELECT id FROM crm_contract)
      AND childcontractbb__c IN (SELECT id FROM crm_contract)
),
reached(origin, id) AS (
    SELECT id, id FROM crm_contract
    UNION
    SELECT origin, there FROM reached JOIN ties ON here = id WHERE there > origin
)
SELECT id AS contract_id, bundle_id, count(*) OVER bundle AS bundle_size,
       count(*) FILTER (status = 'ATTIVO') OVER bundle > 0
           AND count(*) FILTER (status = 'CESSATO') OVER bundle > 0 AS partly_ceased
FROM crm_contract JOIN (SELECT id, min(origin) AS bundle_id FROM reached GROUP BY id) USING (id)
WINDOW bundle AS (PARTITION BY bundle_id)
