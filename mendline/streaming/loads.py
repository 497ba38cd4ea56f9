"""Streaming jobs that monitor the loader's executions and error logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    isnotnull,
    isnull,
    lit,
)

from mendline.accounting.error_logs import ParsedErrorLogs, with_execution_id
from mendline.accounting.ledger import IN_PROGRESS, STARTED, flatten_executions
from mendline.functions.json_text import get_member
from mendline.functions.times import seconds_between
from mendline.location import PathLike, resolve_location
from mendline.operators.frames import union_all
from mendline.operators.joins import salted_join
from mendline.scratch import materialize
from mendline.sinks.keyed_table import REMOVED, KeyedTable
from mendline.sources.objects import get_latest_objects, split_lines
from mendline.streaming.runner import StreamJob, for_each_batch

_PAIR_SCHEMA = """
    run_id bigint, automation_name string, execution_id string, execution_status string, duration_ms bigint,
    unprocessed bigint
"""


def error_counts(uploads: DataFrame, folder: PathLike) -> StreamJob:
    """Maintain counts of error entries and distinct failed records per execution and error code.

    A re-uploaded log retracts its earlier entries, which a streaming aggregation cannot do. Partial counts are
    therefore stored per log, and the executions affected by a micro-batch are re-aggregated from them.
    """
    spark = uploads.sparkSession
    root = resolve_location(spark, folder)
    partial_keys = ["execution_id", "object_key", "code", "record"]
    seen_logs_table = KeyedTable(
        spark, root / "logs", "object_key string, seen_put_id bigint", ["object_key"]
    )
    partials_table = KeyedTable(
        spark,
        root / "shares",
        "execution_id string, object_key string, code string, record string, entries bigint",
        partial_keys,
    )
    counts_table = KeyedTable(
        spark,
        root / "counts",
        "execution_id string, code string, error_entries bigint, failed_records bigint",
        ["execution_id", "code"],
    )

    def update_counts(batch_df: DataFrame, _: int) -> None:
        logs_df = get_latest_objects(batch_df).join(
            seen_logs_table.read(batch_df.select("object_key")), "object_key", "left"
        )
        new_logs_df = materialize(
            logs_df.filter(isnull("seen_put_id") | (col("put_id") > col("seen_put_id")))
        )
        entries_df = (
            ParsedErrorLogs.parse(split_lines(new_logs_df))
            .entries()
            .withColumn("code", get_member(col("fields"), "code"))
        )
        partials_table.replace(
            new_logs_df.select("object_key"),
            entries_df.groupBy(partial_keys).agg(count(lit(1)).alias("entries")),
        )

        affected_ids_df = with_execution_id(new_logs_df).select("execution_id")
        totals_df = (
            partials_table.read(affected_ids_df)
            .groupBy("execution_id", "code")
            .agg(
                F.sum("entries").alias("error_entries"),
                count_distinct("record").alias("failed_records"),
            )
        )
        counts_table.replace(affected_ids_df, totals_df)
        # Mark the logs as seen last, so that a partially processed batch is still treated as new on replay.
        seen_logs_table.upsert(
            new_logs_df.select("object_key", col("put_id").alias("seen_put_id"))
        )

    writer = for_each_batch(
        uploads.select("put_id", "object_key", "content"), update_counts
    )
    return StreamJob(spark, writer, root, counts_table.read)


def run_completions(
    runs: DataFrame, executions: DataFrame, folder: PathLike
) -> StreamJob:
    """Join each open run to its finished execution regardless of arrival order, storing one row per run.

    Each side is stored once, in a table that each micro-batch looks up by its own join keys. These are batch joins,
    so a skewed execution ID shared by many runs is salted as needed.
    """
    spark = runs.sparkSession
    root = resolve_location(spark, folder)
    join_keys = ["execution_id", "automation_name"]
    open_runs_df = runs.filter((col("status") == STARTED) & (col("execution_id") != ""))
    open_runs_df = open_runs_df.select(
        col("id").alias("run_id"), *join_keys, "start_date", "total_records"
    )
    finished_df = flatten_executions(executions).filter(
        col("execution_status") != IN_PROGRESS
    )
    pending_table = KeyedTable(
        spark,
        root / "waiting",
        open_runs_df.schema.toDDL(),
        ["run_id"],
        partition_by="execution_id",
    )
    finished_table = KeyedTable(
        spark, root / "finished", finished_df.schema.toDDL(), join_keys
    )
    completions_table = KeyedTable(spark, root / "pairs", _PAIR_SCHEMA, ["run_id"])

    def update_completions(batch_df: DataFrame, _: int) -> None:
        new_runs_df = batch_df.filter(isnotnull("run_id")).select(*open_runs_df.columns)
        new_executions_df = batch_df.filter(isnull("run_id")).select(
            *finished_df.columns
        )
        finished_table.upsert(new_executions_df.distinct())
        candidates_df = new_runs_df.unionByName(
            pending_table.read(new_executions_df.select(*join_keys))
        )
        joined_df = salted_join(
            candidates_df,
            finished_table.read(batch_df.select(*join_keys)),
            join_keys,
            "left",
            by="run_id",
        )
        joined_df = materialize(joined_df.distinct())
        duration_ms = floor(
            seconds_between(col("start_date"), col("last_updated_at")) * 1000
        )
        metrics = {
            "duration_ms": duration_ms,
            "unprocessed": col("total_records") - col("records_processed"),
        }
        completions_table.upsert(
            joined_df.filter(isnotnull("execution_status")).withColumns(metrics)
        )
        # Update the pending runs last, so that a partially processed batch still finds them on replay.
        pending_table.upsert(
            joined_df.withColumn(REMOVED, isnotnull("execution_status"))
        )

    return StreamJob(
        spark,
        for_each_batch(union_all([open_runs_df, finished_df]), update_completions),
        root,
        completions_table.read,
    )
