"""Contract lookups shared by the rules: record types and latest lifecycle orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mendline.functions.times import crm_time, loader_text
from mendline.operators.joins import salted_join
from mendline.operators.latest import latest_per_key
from mendline.reconciliation.settings import RunSettings
from mendline.sources.tables import Tables

TV_LINK_COLUMN = "childcontracttv__c"
BROADBAND_LINK_COLUMN = "childcontractbb__c"


def get_contracts_with_type(tables: Tables, status: str | None = None) -> DataFrame:
    """Return contracts as ``contract_id, contract_status, ...`` with their record type, filtered by ``status`` if given.

    ``has_record_type`` is null when no record type matches. ``record_type_name`` can differ from the contract's
    denormalized copy in ``recordtypename__c``, and rules use both.
    """
    contracts_df = tables["crm_contract"].withColumnsRenamed(
        {"id": "contract_id", "status": "contract_status"}
    )
    if status is not None:
        contracts_df = contracts_df.filter(col("contract_status") == status)
    record_types_df = tables["crm_record_type"].select(
        col("id").alias("recordtypeid"),
        col("name").alias("record_type_name"),
        lit(True).alias("has_record_type"),
    )
    return salted_join(
        contracts_df, record_types_df, "recordtypeid", "left", by="contract_id"
    )


def active_assets(assets_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Return active assets as ``asset_id, contract_id, ...``."""
    active_df = assets_df.filter(col("status") == settings.codes.active)
    return active_df.withColumnsRenamed(
        {"id": "asset_id", "childcontract__c": "contract_id"}
    )


def get_lifecycle_orders(orders_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Return placed orders that close or reconnect a contract, unpivoted to one row per non-null ``link`` column."""
    codes = settings.codes
    is_cease_change = (col("type") == codes.change) & (
        col("og_action__c") == codes.cease_action
    )
    placed_df = orders_df.filter(
        (col("type").isin(codes.closure, codes.reconnection) | is_cease_change)
        & col("status").isin(*codes.completed_statuses, *codes.underway_statuses)
    ).withColumnsRenamed(
        {"id": "order_id", "type": "order_type", "status": "order_status"}
    )
    detail_columns = [
        name
        for name in placed_df.columns
        if name not in (TV_LINK_COLUMN, BROADBAND_LINK_COLUMN)
    ]
    return (
        placed_df.unpivot(
            detail_columns,
            [TV_LINK_COLUMN, BROADBAND_LINK_COLUMN],
            "link",
            "contract_id",
        )
        .filter(col("contract_id").isNotNull())
        .withColumn("created", crm_time(col("createddate"), settings.strict))
        .drop("createddate")
    )


def get_latest_orders(
    orders_df: DataFrame,
    settings: RunSettings,
    per_link: bool = False,
    details: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest lifecycle order per contract, or per contract and link column if ``per_link`` is set.

    Orders without a valid timestamp rank last, and the highest order id breaks ties. If ``details`` is given, other
    detail columns are pruned before ranking. ``orders_df`` may be a streaming DataFrame.
    """
    keys = ["contract_id", "link"] if per_link else ["contract_id"]
    order_by = ["created", "order_id"]
    candidates_df = get_lifecycle_orders(orders_df, settings)
    latest_df = latest_per_key(
        candidates_df.select(*keys, *order_by, *details) if details else candidates_df,
        keys,
        order_by,
    )
    return latest_df.withColumn("created_at", loader_text(col("created"))).drop(
        "created"
    )
