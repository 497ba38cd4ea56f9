SELECT DISTINCT asset_id, contract_id, productcode, reason FROM {{lingering_assets}} WHERE reason IS NOT NULL
