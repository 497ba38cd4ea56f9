"""Plans for the object store and the database snapshots it contains."""

from pyspark.sql import DataFrame, SparkSession

from mendline.plans.defaults import RUN_TIME, bucket
from mendline.scratch import new_scratch_folder
from mendline.snapshots.catalog import (
    get_latest_snapshots,
    get_table_changes,
    get_tables_to_export,
)
from mendline.snapshots.export import export_snapshot
from mendline.sources.objects import get_latest_objects, summarize_prefixes, with_sizes
from mendline.sources.tables import Tables

EXPORTED_INSTANCE = "backoffice"
EXPORTED_SCHEMAS = ("crm", "doc")


def _read_snapshot_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket(spark, data_dir, "snapshots").uploads()


def list_stored_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total bytes under each prefix in the object store."""
    return summarize_prefixes(
        get_latest_objects(
            with_sizes(Tables.in_folder(spark, data_dir)["stored_object"])
        )
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest completed snapshot for each database instance."""
    return get_latest_snapshots(_read_snapshot_metadata(spark, data_dir)).drop("tables")


def export_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables to export from each instance's latest snapshot, with their export order."""
    tables_df = get_tables_to_export(
        get_latest_snapshots(_read_snapshot_metadata(spark, data_dir)), EXPORTED_SCHEMAS
    )
    return tables_df.select("instance", "list_no", "qualified_name")


def export_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables added to or removed from each instance's next export since the previous snapshot."""
    return get_table_changes(_read_snapshot_metadata(spark, data_dir), EXPORTED_SCHEMAS)


def snapshot_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the back office's CRM and document tables, then read them back and return a summary."""
    return export_snapshot(
        _read_snapshot_metadata(spark, data_dir),
        Tables.in_folder(spark, data_dir),
        EXPORTED_INSTANCE,
        EXPORTED_SCHEMAS,
        new_scratch_folder(spark, "export"),
        RUN_TIME,
    )
