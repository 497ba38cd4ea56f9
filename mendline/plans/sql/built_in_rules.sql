SELECT unnest(['asset_activation_date_updater', 'asset_product_termination_updater', 'contact_email_updater',
               'contract_termination_reason_updater']) AS automation_name
