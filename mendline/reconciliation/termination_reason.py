"""Ceased contracts that lack a termination reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from mendline.functions.text import first_failed_check
from mendline.reconciliation.contracts import get_latest_orders, get_contracts_with_type
from mendline.reconciliation.settings import CrmCodes, RunSettings
from mendline.sources.tables import Tables


def get_contracts_missing_reason(tables: Tables, codes: CrmCodes) -> DataFrame:
    """Return ceased service contracts with a null termination reason. An empty string does not count as missing."""
    return get_contracts_with_type(tables, codes.ceased).filter(
        col("recordtypename__c").isin(*codes.service_types)
        & col("causale_cessazione__c").isNull()
    )


def with_blocker(contracts_with_order: DataFrame, codes: CrmCodes) -> DataFrame:
    """Add a ``blocker`` column with the first failed check for the default reason, or null if all checks pass.

    The default is safe only if the latest order is a completed termination of the contract's own offer.
    """
    checks = [
        (col("has_record_type"), "NO_RECORD_TYPE"),
        (col("order_id").isNotNull(), "NO_ORDER"),
        (col("order_type") != codes.reconnection, "RECONNECTED"),
        (col("order_status").isin(*codes.completed_statuses), "UNFINISHED"),
        (col("offertype__c") == col("record_type_name"), "OFFER_MISMATCH"),
    ]
    return contracts_with_order.withColumn("blocker", first_failed_check(checks))


def _evaluate_contracts(
    tables: Tables, settings: RunSettings, join_type: str
) -> DataFrame:
    orders = get_latest_orders(tables["crm_order"], settings)
    contracts = get_contracts_missing_reason(tables, settings.codes)
    return with_blocker(
        contracts.join(orders, "contract_id", join_type), settings.codes
    )


def build_reason_patch(
    tables: Tables, settings: RunSettings, limit: int | None = None
) -> DataFrame:
    """Build a patch that sets the default reason on each eligible contract, including the supporting order.

    ``limit`` restricts the patch to the lowest ids, so a retry selects the same contracts.
    """
    patch = (
        _evaluate_contracts(tables, settings, "inner")
        .filter(isnull("blocker"))
        .select(
            col("contract_id").alias("id"),
            lit(settings.codes.default_reason).alias("causale_cessazione__c"),
            "order_number__c",
            "contract_status",
            "recordtypename__c",
            "data_cessazione_dt__c",
            "data_richiesta_cessazione_dt__c",
            col("order_id").alias("ordine_id"),
            col("order_type").alias("ordine_tipo"),
            col("order_status").alias("ordine_status"),
            col("created_at").alias("ordine_created_at"),
            "og_schedulateddate__c",
        )
    )
    return patch if limit is None else patch.orderBy("id").limit(limit)


def get_blocked_contracts(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return the contracts ineligible for the default reason, with their blocker, for manual follow-up."""
    blocked = _evaluate_contracts(tables, settings, "left").filter(isnotnull("blocker"))
    return blocked.select("contract_id", "order_id", "blocker")
