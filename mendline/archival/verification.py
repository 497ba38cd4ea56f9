"""Checksum verification of completed deliveries.

Jobs are marked as archived regardless of what happened to their files, so the files are checked separately.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from mendline.archival.delivery import COPIES_TABLE, delivery_report, delivery_tag
from mendline.archival.templates import Template
from mendline.location import Location, PathLike, resolve_location
from mendline.operators.spreading import repartition_by_keys
from mendline.sinks.file_copy import COPIED, with_checksums
from mendline.sinks.versions import VersionedTable

INTACT = "INTACT"


def compare_copies(copies: DataFrame, archive_dir: PathLike) -> DataFrame:
    """Compare archived files with the checksums recorded at copy time, reading each file once.

    Return one row per written ``target_path`` with its number of ``sources`` and a ``finding``: ``MISSING``,
    ``OVERWRITTEN`` (different documents were copied to the same path), ``ALTERED`` (modified after the copy)
    or ``INTACT``.
    """
    expected = (
        copies.filter(col("outcome") == COPIED)
        .groupBy("target_path")
        .agg(
            count(lit(1)).alias("sources"),
            F.min("sha256").alias("least"),
            F.max("sha256").alias("greatest"),
        )
    )
    finding = (
        when(isnull("sha256"), "MISSING")
        .when(col("least") != col("greatest"), "OVERWRITTEN")
        .when(col("sha256") != col("least"), "ALTERED")
        .otherwise(INTACT)
    )
    checksums = with_checksums(
        repartition_by_keys(expected, "target_path"), archive_dir
    )
    return checksums.select("target_path", "sources", finding.alias("finding"))


def verify_delivery(
    spark: SparkSession, state_dir: PathLike, template: Template, run_time: datetime
) -> DataFrame:
    """Run :func:`compare_copies` on a delivery that an archiver recorded in ``state_dir``."""
    root = resolve_location(spark, state_dir)
    report = delivery_report(root, template, run_time)
    if not report.exists():
        raise FileNotFoundError(
            f"{root} holds no finished delivery of {template.name} at {run_time}"
        )
    copies_table = VersionedTable(spark, root / COPIES_TABLE)
    archive_dir = Location(report.read_json()["folder"]).parent
    return compare_copies(
        copies_table.read(copies_table.newest(delivery_tag(template, run_time))),
        archive_dir,
    )
