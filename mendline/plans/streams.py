"""Plans that read tables as streams, process all available data and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from mendline.intake.ledger import IntakeLedger
from mendline.plans.defaults import RUN_TIME, SETTINGS
from mendline.scratch import new_scratch_folder
from mendline.sources.objects import Bucket
from mendline.sources.tables import Tables, stream_table
from mendline.streaming import archival, corrections, intake, loads


def _stream_uploads(spark: SparkSession, data_dir: str, bucket_name: str) -> DataFrame:
    return Bucket(stream_table(spark, data_dir, "stored_object"), bucket_name).uploads()


def file_intake_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register or quarantine uploads as they arrive, and return the intake ledger."""
    folder = new_scratch_folder(spark, "intake-stream")
    ledger = IntakeLedger(spark, folder / "ledger")
    job = intake.build_intake_stream(
        _stream_uploads(spark, data_dir, "intake"), ledger, folder / "errors", folder
    )
    return job.catch_up().select(
        "first_put_id",
        "file_name",
        "input_file_name",
        "job_status",
        "total_rows",
        "transaction_id",
    )


def stream_intake_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected uploads per hour."""
    return intake.hourly_intake(
        _stream_uploads(spark, data_dir, "intake"), new_scratch_folder(spark, "hourly")
    ).catch_up()


def stream_intake_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's accepted uploads into bursts."""
    return intake.upload_bursts(
        _stream_uploads(spark, data_dir, "intake"), new_scratch_folder(spark, "bursts")
    ).catch_up()


def stream_activation_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose activation dates for incoming assets, deduplicated by asset."""
    assets_df = stream_table(spark, data_dir, "crm_asset")
    tables = Tables.in_folder(spark, data_dir)
    return corrections.activation_patches(
        assets_df, tables, new_scratch_folder(spark, "activations"), SETTINGS
    ).catch_up()


def stream_termination_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the termination reason patch from incoming orders."""
    orders_df = stream_table(spark, data_dir, "crm_order")
    tables = Tables.in_folder(spark, data_dir)
    return corrections.termination_reasons(
        orders_df, tables, new_scratch_folder(spark, "reasons"), SETTINGS
    ).catch_up()


def stream_load_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count load errors by execution and error code from new and overwritten logs."""
    return loads.error_counts(
        _stream_uploads(spark, data_dir, "errors"),
        new_scratch_folder(spark, "error-counts"),
    ).catch_up()


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream of open runs to the stream of finished executions."""
    runs_df, executions_df = (
        stream_table(spark, data_dir, name) for name in ("run_ledger", "load_execution")
    )
    return loads.run_completions(
        runs_df, executions_df, new_scratch_folder(spark, "completions")
    ).catch_up()


def stream_archival_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the queue of documents due for archival from incoming jobs."""
    jobs_df = stream_table(spark, data_dir, "doc_job")
    metadata_df = Tables.in_folder(spark, data_dir)["doc_meta"]
    return archival.archival_queue(
        jobs_df, metadata_df, new_scratch_folder(spark, "queue"), RUN_TIME
    ).catch_up()
