"""Archival reports: transfer summaries, backlog status, object store audits and delay percentiles."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sort_array,
    when,
)

from mendline.archival.selection import (
    DOCUMENT_KEY,
    FILE_KEY,
    JOB_ORDER,
    detailed_jobs,
    has_output,
    is_recent,
    minute_folder,
    ready_jobs,
    with_details_check,
)
from mendline.archival.templates import ARCHIVED, MANIFEST_NAME, READY, match_template
from mendline.functions.paths import resolve_key
from mendline.functions.text import first_failed_check
from mendline.functions.times import seconds_between, timestamp_literal
from mendline.location import PathLike, resolve_location
from mendline.operators.joins import skew_join
from mendline.operators.latest import latest_per_key
from mendline.session import run_concurrently


def summarize_transfers(
    documents: DataFrame, run_time: datetime, output_dir: PathLike
) -> DataFrame:
    """Summarise ``documents`` by template and write the result as JSON under a new ``output_dir``.

    The ``transferred`` and ``failed`` file lists are written alongside it, one line per file. Each summary also
    collects its failed keys into an array, which must fit in a single row.
    """
    spark = documents.sparkSession
    root = resolve_location(spark, output_dir)
    files = documents.select("template", *FILE_KEY, "copied")
    outputs = {
        "transferred": files.filter("copied").drop("copied"),
        "failed": files.filter("not copied").drop("copied"),
    }
    run_concurrently(
        spark,
        [partial(df.write.json, (root / name).uri) for name, df in outputs.items()],
    )
    summaries = documents.groupBy("template").agg(
        lit(minute_folder(run_time)).alias("folder"),
        lit(MANIFEST_NAME).alias("metadata_file"),
        count(lit(1)).alias("total_files_requested"),
        count_if("copied").alias("files_transferred"),
        sort_array(collect_list(when(~col("copied"), col("source_key")))).alias(
            "failed_files"
        ),
    )
    summaries.write.json((root / "summaries").uri)
    return spark.read.schema(summaries.schema).json((root / "summaries").uri)


def classify_backlog(
    jobs: DataFrame,
    details: DataFrame,
    listing: DataFrame,
    run_time: datetime,
    source_prefix: str = "jobs/",
) -> DataFrame:
    """Return each ready job's ``state``: ``DUE`` if the next delivery will archive it, else the first failed check."""
    failed_check = first_failed_check(
        [
            (isnotnull("template"), "NO_TEMPLATE"),
            (has_output(), "NO_OUTPUT"),
            (is_recent(run_time), "OUT_OF_WINDOW"),
            (col("details_ok"), "NO_DETAILS"),
        ]
    )
    ready = ready_jobs(jobs).withColumn("template", match_template(col("description")))
    ready = with_details_check(ready, detailed_jobs(details)).withColumn(
        "obstacle", failed_check
    )
    source_key = resolve_key(source_prefix, col("output_file_name")).alias("object_key")
    eligible = ready.filter(isnull("obstacle")).select(
        *DOCUMENT_KEY, *JOB_ORDER, source_key
    )
    existing_keys = listing.select("object_key", lit("DUE").alias("found"))
    latest_jobs = skew_join(
        latest_per_key(eligible, DOCUMENT_KEY, JOB_ORDER),
        existing_keys,
        "object_key",
        "left",
    )
    job_states = latest_jobs.select(
        "job_id", coalesce("found", lit("SOURCE_MISSING")).alias("verdict")
    )
    return ready.join(job_states, "job_id", "left").select(
        "job_id",
        "template",
        coalesce("obstacle", "verdict", lit("SUPERSEDED")).alias("state"),
        datediff(timestamp_literal(run_time), "start_date").alias("age_days"),
    )


def audit_store(
    jobs: DataFrame, listing: DataFrame, source_prefix: str = "jobs/"
) -> DataFrame:
    """Find ``MISSING`` or ``EMPTY`` objects referenced by ready jobs, and orphaned (``OWNERLESS``) objects."""
    expected_keys = (
        jobs.filter(has_output())
        .groupBy(
            resolve_key(source_prefix, col("output_file_name")).alias("object_key")
        )
        .agg(count_if(col("archival_status") == READY).alias("ready_jobs"))
    )
    has_ready_jobs = col("ready_jobs") > 0
    finding = (
        when(has_ready_jobs & isnull("size_bytes"), "MISSING")
        .when(has_ready_jobs & (col("size_bytes") == 0), "EMPTY")
        .when(
            isnull("ready_jobs") & col("object_key").startswith(source_prefix),
            "OWNERLESS",
        )
    )
    return (
        expected_keys.join(listing, "object_key", "full")
        .select("object_key", finding.alias("finding"), "ready_jobs", "size_bytes")
        .filter(isnotnull("finding"))
        .fillna({"ready_jobs": 0})
    )


def estimate_delay_percentiles(jobs: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate percentiles of the start-to-archival delay in seconds, per template and month.

    The relative error of the approximation is ``1 / accuracy``.
    """
    delay = seconds_between(col("start_date"), col("archival_time")).cast("double")
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        jobs.filter(
            (col("archival_status") == ARCHIVED)
            & isnotnull("start_date")
            & isnotnull("archival_time")
        )
        .groupBy(
            coalesce(match_template(col("description")), lit("OTHER")).alias(
                "template"
            ),
            col("start_date").cast("string").substr(1, 7).alias("start_month"),
        )
        .agg(
            count(lit(1)).alias("jobs"),
            percentile_approx(delay, list(percentiles.values()), accuracy).alias(
                "delays"
            ),
        )
        .withColumns(
            {name: col("delays")[index] for index, name in enumerate(percentiles)}
        )
        .drop("delays")
    )
