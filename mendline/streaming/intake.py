"""Streaming jobs for file intake and upload monitoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lag, lit, window

from mendline.functions.times import seconds_between
from mendline.intake.checks import UPLOADED, IntakePolicy, judge_uploads
from mendline.intake.inbox import Inbox
from mendline.intake.job import take_in
from mendline.intake.ledger import IntakeLedger
from mendline.location import PathLike, resolve_location
from mendline.operators.frames import union_all
from mendline.scratch import materialize, scratch_scope
from mendline.sinks.keyed_table import KeyedTable
from mendline.streaming.runner import StreamJob, for_each_batch, upsert_to_table

_BURST_SCHEMA = "sender string, first_put timestamp_ntz, last_put timestamp_ntz, uploads bigint, total_rows bigint"


def build_intake_stream(
    uploads: DataFrame,
    ledger: IntakeLedger,
    error_folder: PathLike,
    folder: PathLike,
    policy: IntakePolicy = IntakePolicy(),
) -> StreamJob:
    """Run the intake job on each micro-batch of uploads. The ledger is the only state and makes replays idempotent."""
    spark = uploads.sparkSession

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            take_in(batch_df, ledger, error_folder, policy)

    return StreamJob(
        spark,
        uploads.writeStream.foreachBatch(ingest_batch),
        resolve_location(spark, folder),
        ledger.read,
    )


def build_inbox_polling_stream(inbox: Inbox, folder: PathLike) -> StreamJob:
    """Poll an inbox folder on every trigger.

    Spark's file source would miss empty, hidden and re-uploaded files, so a rate source is used purely as a timer.
    """
    spark = inbox.folder.spark

    def poll_inbox(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            inbox.sweep()

    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return StreamJob(
        spark,
        rate_df.writeStream.foreachBatch(poll_inbox),
        resolve_location(spark, folder),
        inbox.ledger.read,
    )


def hourly_intake(
    uploads: DataFrame, folder: PathLike, policy: IntakePolicy = IntakePolicy()
) -> StreamJob:
    """Maintain hourly counts of accepted and rejected uploads, along with their row and byte totals."""
    is_accepted = col("job_status") == UPLOADED
    hourly_df = (
        judge_uploads(uploads, policy)
        .groupBy(window("put_time", "1 hour").start.alias("hour_start"))
        .agg(
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("rejected"),
            F.sum("total_rows").alias("total_rows"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    return upsert_to_table(
        hourly_df, ["hour_start"], resolve_location(uploads.sparkSession, folder)
    )


def upload_bursts(
    uploads: DataFrame,
    folder: PathLike,
    policy: IntakePolicy = IntakePolicy(),
    gap_minutes: int = 30,
) -> StreamJob:
    """Sessionize each sender's accepted uploads into bursts, with consecutive uploads at most ``gap_minutes`` apart.

    Uploads in the same slot (a tumbling window as long as the gap) always belong to the same burst. The stream
    therefore pre-aggregates by slot and builds bursts from each sender's slots, whose number per day is bounded
    regardless of upload volume. Each micro-batch recomputes only the bursts within one gap of its time range.
    """
    spark = uploads.sparkSession
    root = resolve_location(spark, folder)
    slots_table = KeyedTable(
        spark,
        root / "slots",
        f"slot timestamp_ntz, {_BURST_SCHEMA}",
        ["sender", "slot"],
    )
    bursts_table = KeyedTable(
        spark, root / "bursts", _BURST_SCHEMA, ["sender", "first_put"]
    )
    slot_totals_df = (
        judge_uploads(uploads, policy)
        .filter(col("job_status") == UPLOADED)
        .groupBy(
            "sender", window("put_time", f"{gap_minutes} minutes").start.alias("slot")
        )
        .agg(
            F.min("put_time").alias("first_put"),
            F.max("put_time").alias("last_put"),
            count(lit(1)).alias("uploads"),
            F.sum("total_rows").alias("total_rows"),
        )
    )

    def update_bursts(changed_slots_df: DataFrame, _: int) -> None:
        slots_table.upsert(changed_slots_df)
        senders_df = changed_slots_df.select("sender")
        nearby_bursts_df = materialize(
            _filter_nearby_periods(
                bursts_table.read(senders_df), changed_slots_df, gap_minutes
            )
        )
        affected_slots_df = _filter_nearby_periods(
            slots_table.read(senders_df),
            union_all([changed_slots_df, nearby_bursts_df]),
            0,
        )
        bursts_table.replace(
            nearby_bursts_df.select("sender", "first_put"),
            _sessionize_slots(affected_slots_df, gap_minutes),
        )

    return StreamJob(
        spark, for_each_batch(slot_totals_df, update_bursts), root, bursts_table.read
    )


def _filter_nearby_periods(
    periods_df: DataFrame, reference_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the periods within ``gap_minutes`` of their sender's overall time range in ``reference_df``."""
    ranges_df = reference_df.groupBy("sender").agg(
        F.min("first_put").alias("since"), F.max("last_put").alias("until")
    )
    gap_before = seconds_between(col("last_put"), col("since"))
    gap_after = seconds_between(col("until"), col("first_put"))
    return (
        periods_df.join(ranges_df, "sender")
        .filter(greatest(gap_before, gap_after) <= gap_minutes * 60)
        .select(*periods_df.columns)
    )


def _sessionize_slots(slots_df: DataFrame, gap_minutes: int) -> DataFrame:
    sender_window = Window.partitionBy("sender").orderBy("slot")
    gap_seconds = seconds_between(lag("last_put").over(sender_window), col("first_put"))
    return (
        slots_df.withColumn("after_pause", gap_seconds > gap_minutes * 60)
        .withColumn("burst", count_if("after_pause").over(sender_window))
        .groupBy("sender", "burst")
        .agg(
            F.min("first_put").alias("first_put"),
            F.max("last_put").alias("last_put"),
            F.sum("uploads").alias("uploads"),
            F.sum("total_rows").alias("total_rows"),
        )
        .drop("burst")
    )
