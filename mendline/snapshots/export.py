"""Snapshot and catalog export jobs.

``current-export.json`` is updated only after all tables of an export are written, so readers switch to the new export
atomically and stay on the previous one if any table fails. A restarted job reuses the original plan and skips the
completed tables.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from mendline.functions.times import format_run_timestamp
from mendline.location import Location, PathLike, resolve_location
from mendline.operators.frames import create_local_df
from mendline.session import run_concurrently
from mendline.snapshots.catalog import get_latest_snapshots, get_tables_to_export
from mendline.sources.catalog import Catalog
from mendline.sources.tables import Tables

CURRENT_EXPORT_FILE = "current-export.json"

_SNAPSHOT_RESULT_SCHEMA = "qualified_name string, export_id string, snapshot_arn string, row_count bigint, null_cells bigint"
_CATALOG_RESULT_SCHEMA = "qualified_name string, list_no int, column_count int, row_count bigint, null_cells bigint"


def export_snapshot(
    metadata_uploads: DataFrame,
    tables: Tables,
    instance: str,
    schemas: Sequence[str],
    target: PathLike,
    run_time: datetime,
) -> DataFrame:
    """Export the latest snapshot's tables in ``schemas`` as Parquet and return statistics read from the output.

    Schema ``crm`` and table ``asset`` map to the table ``crm_asset``; entries with no matching table are skipped.
    """

    def build_plan() -> list[dict]:
        snapshot = get_latest_snapshots(metadata_uploads).filter(
            col("instance") == instance
        )
        return [
            {
                "table": name,
                "qualified_name": entry.qualified_name,
                "snapshot_arn": entry.snapshot_arn,
            }
            for entry in get_tables_to_export(snapshot, schemas).collect()
            if (name := f"{entry.table_schema}_{entry.table_name}") in tables
        ]

    return create_local_df(
        tables.spark,
        _run_export(tables.spark, build_plan, tables.as_stored, target, run_time),
        _SNAPSHOT_RESULT_SCHEMA,
    )


def export_catalog(
    spark: SparkSession,
    catalog: Catalog,
    schemas: Sequence[str],
    target: PathLike,
    run_time: datetime,
    database_name: str = "postgres",
) -> DataFrame:
    """Export the catalog's current tables in ``schemas`` as Parquet and return statistics read from the output."""

    def build_plan() -> list[dict]:
        catalog_tables = sorted(
            (schema, *table)
            for schema in set(schemas)
            for table in catalog.list_tables(schema).items()
        )
        return [
            {
                "table": identifier,
                "qualified_name": f"{database_name}.{schema}.{name}",
                "list_no": list_no,
            }
            for list_no, (schema, name, identifier) in enumerate(
                catalog_tables, start=1
            )
        ]

    return create_local_df(
        spark,
        _run_export(spark, build_plan, catalog.read, target, run_time),
        _CATALOG_RESULT_SCHEMA,
    )


def _run_export(
    spark: SparkSession,
    build_plan: Callable[[], list[dict]],
    read: Callable[[str], DataFrame],
    target: PathLike,
    run_time: datetime,
) -> list[dict]:
    """Execute the plan and return its entries with their counts. An empty plan leaves the previous export current."""
    root = resolve_location(spark, target)
    export_id = f"export-snapshot-{format_run_timestamp(run_time)}"
    plan_file = root / export_id / "plan.json"
    if not plan_file.exists():
        if not (entries := build_plan()):
            return []
        plan_file.write_json(entries)

    actions = [
        partial(_export_table, read, root, export_id, entry)
        for entry in plan_file.read_json()
    ]
    exported = run_concurrently(spark, actions)
    manifest_file = root / CURRENT_EXPORT_FILE
    if (
        not manifest_file.exists()
        or manifest_file.read_json()["export_id"] <= export_id
    ):
        manifest_file.write_json({"export_id": export_id, "tables": exported})
    return exported


def _export_table(
    read: Callable[[str], DataFrame], root: Location, export_id: str, entry: dict
) -> dict:
    result_file = root / export_id / f"{entry['qualified_name']}.json"
    if not result_file.exists():
        folder = f"{export_id}/{entry['qualified_name']}"
        if (root / folder).exists():
            folder += f".retry-{uuid4().hex[:8]}"
        source_df = read(entry["table"])
        source_df.write.parquet((root / folder).uri)
        written_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
            (root / folder).uri
        )
        row_count, *non_null_counts = written_df.agg(
            count(lit(1)), *(count(f"`{name}`") for name in written_df.columns)
        ).first()
        counts = {
            "column_count": len(non_null_counts),
            "row_count": row_count,
            "null_cells": row_count * len(non_null_counts) - sum(non_null_counts),
        }
        result_file.write_json(
            {**entry, **counts, "export_id": export_id, "folder": folder}
        )
    return result_file.read_json()


def read_export(spark: SparkSession, target: PathLike) -> dict[str, DataFrame]:
    """Return the tables of the current export, keyed by qualified name."""
    root = resolve_location(spark, target)
    exported = (root / CURRENT_EXPORT_FILE).read_json()["tables"]
    return {
        entry["qualified_name"]: spark.read.parquet((root / entry["folder"]).uri)
        for entry in exported
    }
