SELECT contact_id_full AS id, billing_email AS email_to_update FROM {{contact_email_evidence}}
