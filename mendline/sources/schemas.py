"""Declared schemas of the input tables. Timestamps are UTC; the CRM stores its timestamps as strings."""

SCHEMAS = {
    "crm_asset": """
        id string, childcontract__c string, productcode string, status string, rootproductspec__c string,
        createddate string, vlocity_cmt__activationdate__c string, vlocity_cmt__provisioningstatus__c string,
        vlocity_cmt__disconnectdate__c string, vlocity_cmt__action__c string
    """,
    "crm_contract": """
        id string, status string, recordtypeid string, recordtypename__c string, order_number__c string,
        startdate string, billing_id__c string, causale_cessazione__c string, data_cessazione_dt__c string,
        data_richiesta_cessazione_dt__c string
    """,
    "crm_record_type": "id string, name string",
    "crm_order": """
        id string, type string, status string, og_action__c string, offertype__c string, createddate string,
        og_schedulateddate__c string, childcontracttv__c string, childcontractbb__c string
    """,
    "crm_account": """
        id string, parentid string, vlocity_cmt__billdeliverymethod__c string,
        vlocity_cmt__billingemailaddress__c string, vlocity_cmt__personcontactid__c string
    """,
    "crm_contact": "id string, email string",
    "doc_job": """
        id bigint, input_file_name string, output_file_name string, description string, cga string,
        start_date timestamp_ntz, archival_status string, archival_time timestamp_ntz
    """,
    "doc_meta": """
        meta_id bigint, job_id bigint, ds_id string, ds_mode string, ds_date_time timestamp_ntz,
        ds_id_cgs string, contract_type string, tv_order_number string, bb_order_number string,
        hw_order_number string, offer_type string, contract_code_tv string, work_order_number string
    """,
    "doc_config": "config_name string, config_value string, active boolean, created_date timestamp_ntz",
    "run_ledger": """
        id bigint, automation_name string, status string, start_date timestamp_ntz, end_date timestamp_ntz,
        total_records bigint, passed_records bigint, failed_records bigint, s3_file_name string,
        stack_trace string, execution_id string
    """,
    "load_execution": """
        execution_id string, automation_name string, execution_status string, last_updated_at timestamp_ntz,
        execution_result struct<records_processed: bigint>
    """,
    "stored_object": """
        put_id bigint, bucket_name string, object_key string, put_time timestamp_ntz, content binary
    """,
}

# CRM extracts that may contain exact duplicate rows. The other extracts are unique by id.
TABLES_WITH_DUPLICATES = frozenset({"crm_asset", "crm_order"})
