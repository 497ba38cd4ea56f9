"""Backfill missing contact emails from e-billing accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, isnull, left, length

from mendline.operators.joins import salted_join
from mendline.reconciliation.settings import RunSettings
from mendline.scratch import materialize
from mendline.sources.tables import Tables

# CRM ids end in a checksum that the CRM UI omits.
_ID_CHECKSUM_LENGTH = 3


def get_email_proposals(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return the active service contracts whose billing email can backfill the customer's contact.

    The join path is contract -> billing account -> parent account -> contact. An empty string counts as an
    existing email on both the billing account and the contact.
    """
    codes = settings.codes
    accounts_df = tables["crm_account"]
    contacts_df = (
        tables["crm_contact"]
        .filter(isnull("email"))
        .select(col("id").alias("contact_id"))
    )
    customers_df = accounts_df.select(
        col("id").alias("parentid"),
        col("vlocity_cmt__personcontactid__c").alias("contact_id"),
    )
    billing_df = accounts_df.filter(
        col("vlocity_cmt__billdeliverymethod__c") == codes.electronic_billing
    ).select(
        col("id").alias("billing_id__c"),
        "parentid",
        col("vlocity_cmt__billingemailaddress__c").alias("billing_email"),
    )
    missing_email_df = salted_join(
        customers_df.dropna(), contacts_df, "contact_id", by="parentid"
    )
    candidates_df = salted_join(
        billing_df.dropna(), missing_email_df, "parentid", by="billing_id__c"
    )
    contracts_df = tables["crm_contract"].filter(
        (col("status") == codes.active)
        & col("recordtypename__c").isin(*codes.service_types)
    )
    return salted_join(
        contracts_df.withColumnRenamed("id", "contract_id"),
        candidates_df,
        "billing_id__c",
        by="contract_id",
    )


def email_patch(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return one patch row per qualifying contract, so a contact may have duplicate or conflicting emails."""
    return get_email_proposals(tables, settings).select(
        col("contact_id").alias("id"), col("billing_email").alias("email_to_update")
    )


def get_email_evidence(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return each proposal's source contract and account, with the contact's distinct candidate email count."""
    proposals_df = materialize(get_email_proposals(tables, settings))
    email_counts_df = proposals_df.groupBy("contact_id").agg(
        count_distinct("billing_email").alias("candidate_emails")
    )
    return salted_join(
        proposals_df, email_counts_df, "contact_id", by="contract_id"
    ).select(
        "contract_id",
        col("contact_id").alias("contact_id_full"),
        left("contact_id", length("contact_id") - _ID_CHECKSUM_LENGTH).alias(
            "contact_id"
        ),
        "recordtypename__c",
        "order_number__c",
        "billing_id__c",
        "billing_email",
        "candidate_emails",
    )
