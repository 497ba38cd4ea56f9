"""Streaming correction rules for incoming CRM records. Contracts and record types are static tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from mendline.location import PathLike, resolve_location
from mendline.operators.latest import deduplicate_by_key
from mendline.reconciliation.activation import propose_dates, get_undated_assets
from mendline.reconciliation.contracts import get_latest_orders
from mendline.reconciliation.settings import RunSettings
from mendline.reconciliation.termination_reason import (
    get_contracts_missing_reason,
    with_blocker,
)
from mendline.sinks.csv_folder import read_csv, write_csv
from mendline.sinks.keyed_table import REMOVED, KeyedTable
from mendline.sources.tables import Tables
from mendline.streaming.runner import StreamJob, for_each_batch


def activation_patches(
    assets: DataFrame, tables: Tables, folder: PathLike, settings: RunSettings
) -> StreamJob:
    """Propose activation dates for incoming assets, deduplicated by asset ID.

    Each micro-batch writes a patch CSV under ``patch/``.
    """
    root = resolve_location(tables.spark, folder)
    patch_dir = root / "patch"
    patch_dir.make_folder()
    undated_df = get_undated_assets(assets, settings).select(
        "asset_id", "contract_id", "createddate"
    )

    def write_patch(batch_df: DataFrame, batch_id: int) -> None:
        patch_df = propose_dates(batch_df, tables, settings).select(
            col("asset_id").alias("assetid"), "date_to_update"
        )
        write_csv(patch_df, patch_dir / f"batch-{batch_id:08d}")

    return StreamJob(
        tables.spark,
        for_each_batch(deduplicate_by_key(undated_df, ["asset_id"]), write_patch),
        root,
        lambda: read_csv(
            tables.spark, patch_dir, "assetid string, date_to_update string"
        ).fillna({"assetid": ""}),
    )


def termination_reasons(
    orders: DataFrame, tables: Tables, folder: PathLike, settings: RunSettings
) -> StreamJob:
    """Maintain the termination-reason patch table, deleting a row when a newer order blocks it.

    The state holds each contract's latest order by creation time, so a late-arriving older order has no effect.
    """
    root = resolve_location(tables.spark, folder)
    schema = "id string, causale_cessazione__c string, ordine_id string, ordine_created_at string"
    patch_table = KeyedTable(tables.spark, root / "patch", schema, ["id"])

    def upsert_patch(latest_orders_df: DataFrame, _: int) -> None:
        contracts_df = get_contracts_missing_reason(tables, settings.codes).join(
            latest_orders_df, "contract_id"
        )
        patch_table.upsert(
            with_blocker(contracts_df, settings.codes).select(
                col("contract_id").alias("id"),
                lit(settings.codes.default_reason).alias("causale_cessazione__c"),
                col("order_id").alias("ordine_id"),
                col("created_at").alias("ordine_created_at"),
                isnotnull("blocker").alias(REMOVED),
            )
        )

    return StreamJob(
        tables.spark,
        for_each_batch(get_latest_orders(orders, settings), upsert_patch),
        root,
        patch_table.read,
    )
