"""Parse snapshot metadata: one JSON object per snapshot, with its instance, creation time and table list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    from_json,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from mendline.functions.json_text import parse_json_strict
from mendline.functions.times import zulu_time
from mendline.operators.frames import with_columns_evaluated_once
from mendline.operators.latest import latest_per_key
from mendline.sources.objects import get_latest_objects

_METADATA_SCHEMA = "struct<DBInstanceIdentifier:string,DBSnapshotArn:string,SnapshotCreateTime:string,tables:string>"
_TABLE_ENTRY_SCHEMA = "struct<table_schema:string,table_name:string>"
_SNAPSHOT_ORDER = ("create_time", "snapshot_arn", "put_id")


def get_completed_snapshots(uploads: DataFrame) -> DataFrame:
    """Parse the snapshot metadata, skipping truncated JSON and snapshots that have no creation time yet."""
    objects = get_latest_objects(uploads.select("put_id", "object_key", "content"))
    parsed = with_columns_evaluated_once(
        objects,
        snapshot=parse_json_strict(col("content").cast("string"), _METADATA_SCHEMA),
    ).select(
        col("snapshot.DBInstanceIdentifier").alias("instance"),
        col("snapshot.DBSnapshotArn").alias("snapshot_arn"),
        zulu_time(col("snapshot.SnapshotCreateTime")).alias("create_time"),
        "snapshot.tables",
        "put_id",
    )
    return parsed.dropna(subset=["instance", "snapshot_arn", "create_time"])


def get_latest_snapshots(uploads: DataFrame) -> DataFrame:
    """Return each instance's latest completed snapshot by creation time, with a count of completed ``snapshots``."""
    return latest_per_key(
        get_completed_snapshots(uploads),
        ["instance"],
        _SNAPSHOT_ORDER,
        snapshots=count(lit(1)),
    ).drop("put_id")


def _tables_in_schemas(schemas: Sequence[str]) -> Column:
    """Return an array of a snapshot's distinct tables in ``schemas``, sorted by schema and name."""
    all_tables = transform(
        from_json("tables", "array<string>"),
        lambda entry: from_json(entry, _TABLE_ENTRY_SCHEMA),
    )
    matching_tables = F.filter(
        all_tables,
        lambda table: table.table_schema.isin(*schemas) & table.table_name.isNotNull(),
    )
    return coalesce(sort_array(array_distinct(matching_tables)), array())


def get_tables_to_export(
    snapshots: DataFrame, schemas: Sequence[str], database: str = "postgres"
) -> DataFrame:
    """Return each snapshot's distinct tables in ``schemas``, numbered by schema and name, with a ``qualified_name``."""
    exploded = snapshots.select(
        "*", posexplode(_tables_in_schemas(schemas)).alias("position", "table")
    )
    return exploded.select(
        "instance",
        "snapshot_arn",
        (col("position") + 1).alias("list_no"),
        "table.*",
        concat_ws(".", lit(database), "table.table_schema", "table.table_name").alias(
            "qualified_name"
        ),
    )


def get_table_changes(uploads: DataFrame, schemas: Sequence[str]) -> DataFrame:
    """Return the tables in ``schemas`` that were ``ADDED`` or ``DROPPED`` in each instance's latest snapshot.

    Each export replaces the previous one, so readers lose access to a dropped table. Spark also applies the rank
    filter before the shuffle, so each task shuffles at most two snapshots per instance.
    """
    latest_first = Window.partitionBy("instance").orderBy(*map(desc, _SNAPSHOT_ORDER))
    snapshot = struct("snapshot_arn", _tables_in_schemas(schemas).alias("tables"))
    snapshot_pairs = (
        get_completed_snapshots(uploads)
        .withColumn("rank", row_number().over(latest_first))
        .filter(col("rank") <= 2)
        .groupBy("instance")
        .agg(
            *(
                F.max(when(col("rank") == rank, snapshot)).alias(name)
                for rank, name in [(1, "new"), (2, "old")]
            )
        )
    )
    changes = create_map(
        lit("ADDED"),
        array_except("new.tables", "old.tables"),
        lit("DROPPED"),
        array_except("old.tables", "new.tables"),
    )
    return snapshot_pairs.select(
        "*", explode(changes).alias("change", "tables")
    ).select(
        "instance",
        "new.snapshot_arn",
        col("old.snapshot_arn").alias("previous_arn"),
        inline("tables"),
        "change",
    )
