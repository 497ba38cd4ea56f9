WITH newest AS {{newest_order_per_side}},
live AS (
    SELECT *, coalesce(recordtypename__c = 'TV' AND rootproductspec__c IS DISTINCT FROM 'TELCO'
                       OR recordtypename__c = 'BB' AND rootproductspec__c = 'TELCO', false) AS fits
    FROM {{lingering_assets}}
    WHERE reason IS DISTINCT FROM 'NO_RECORD_TYPE' AND recordtypename__c <> 'HW'
      AND NOT contains(productcode, 'PENAL')
      AND productcode NOT IN ('EXIT_FEE_TV', 'COSTI_DI_DISATTIVAZIONE_TV', 'COSTI_DI_CESSAZIONE_BB')
),
counted AS (
    SELECT contract_id, offer, count(DISTINCT asset_id) FILTER (fits) + bool_or(NOT fits)::INT AS assets
    FROM live
    GROUP BY ALL
)
SELECT assets AS numero_asset_attivi, contract.id AS contratto_id, order_number__c, data_cessazione_dt__c,
       recordtypename__c, tv.type AS type_tv, tv.status AS status_tv, tv.og_action__c AS og_action_tv,
       bb.type AS type_bb, bb.status AS status_bb, bb.og_action__c AS og_action_bb,
       tv.created_at AS createddate_tv, bb.created_at AS createddate_bb
FROM counted
JOIN crm_contract contract ON contract.id = counted.contract_id
LEFT JOIN newest tv ON tv.side = 'TV' AND tv.contract_id = contract.id AND tv.offertype__c = offer
LEFT JOIN newest bb ON bb.side = 'BB' AND bb.contract_id = contract.id AND bb.offertype__c = offer
