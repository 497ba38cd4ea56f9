"""Backfill missing activation dates on active assets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from mendline.functions.times import crm_time, greatest_or_null
from mendline.operators.joins import salted_join
from mendline.reconciliation.contracts import active_assets, get_contracts_with_type
from mendline.reconciliation.settings import RunSettings
from mendline.sources.tables import Tables

AUDIT_SCHEMA = """
    assetid string, productcode string, order_number string, asset_status string, asset_activ_date string,
    contract_startdate string, asset_createddate string, recordtypename string, date_to_update string,
    update_time string
"""


def get_undated_assets(assets_df: DataFrame, settings: RunSettings) -> DataFrame:
    return active_assets(assets_df, settings).filter(
        col("vlocity_cmt__activationdate__c").isNull()
    )


def propose_dates(
    undated_df: DataFrame, tables: Tables, settings: RunSettings
) -> DataFrame:
    """Inner-join undated assets to active service contracts, and add ``date_to_update``.

    An asset can't be active before both it and its contract exist, so the later of the two dates is proposed. If
    either is null, the proposal is null, or the asset's creation date when ``settings.fallback_to_created`` is set.
    Assets with no creation time are excluded if their contract has a start date.
    """
    codes = settings.codes
    contracts_df = get_contracts_with_type(tables, codes.active).filter(
        col("record_type_name").isin(*codes.service_types)
    )
    created_at = crm_time(col("createddate"), settings.strict)
    started_at = crm_time(col("startdate"), settings.strict)
    fallback_columns = [col("created")] if settings.fallback_to_created else []
    proposed_time = coalesce(
        greatest_or_null(col("created"), col("started")), *fallback_columns
    )
    return (
        salted_join(undated_df, contracts_df, "contract_id", by="asset_id")
        .withColumns({"created": created_at, "started": started_at})
        .filter(col("created").isNotNull() | col("started").isNull())
        .withColumn("date_to_update", proposed_time.cast("date").cast("string"))
    )


def activation_audit(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return one audit row per asset to backfill, with the proposed date and its source values."""
    proposals_df = propose_dates(
        get_undated_assets(tables["crm_asset"], settings), tables, settings
    )
    return proposals_df.select(
        col("asset_id").alias("assetid"),
        "productcode",
        col("order_number__c").alias("order_number"),
        col("status").alias("asset_status"),
        col("vlocity_cmt__activationdate__c").alias("asset_activ_date"),
        col("startdate").alias("contract_startdate"),
        col("createddate").alias("asset_createddate"),
        col("record_type_name").alias("recordtypename"),
        "date_to_update",
        lit(f"{settings.run_time:%Y-%m-%d %H:%M}").alias("update_time"),
    ).distinct()


def compare_audits(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Classify the finding for each asset in either audit as ``FIXED``, ``NEW`` or ``STILL_OPEN``."""
    before_df = earlier_df.select("assetid", struct("date_to_update").alias("before"))
    after_df = later_df.select("assetid", struct("date_to_update").alias("after"))
    change_type = (
        when(isnull("after"), "FIXED")
        .when(isnull("before"), "NEW")
        .otherwise("STILL_OPEN")
    )
    return before_df.join(after_df, "assetid", "full").select(
        "assetid",
        change_type.alias("change"),
        col("before.date_to_update").alias("earlier_date"),
        col("after.date_to_update").alias("later_date"),
    )
