SELECT assetid, date_to_update FROM {{asset_activation_date_job}}
