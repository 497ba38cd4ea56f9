"""Notifications for failed and partially failed runs, consumed by alerting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, struct, to_json, when

from mendline.accounting.ledger import RULE_FAILED, FAILED_STATUSES
from mendline.location import PathLike
from mendline.sinks.named_files import write_named_files


def build_failure_notifications(runs: DataFrame) -> DataFrame:
    """Return one row per failed or partially failed run, with the ``stage`` that failed: ``RULE`` or ``LOAD``."""
    return runs.filter(col("status").isin(*FAILED_STATUSES)).select(
        col("id").alias("run_id"),
        "automation_name",
        "status",
        when(col("status") == RULE_FAILED, "RULE").otherwise("LOAD").alias("stage"),
        coalesce("end_date", "start_date").alias("failed_at"),
        "execution_id",
        "failed_records",
        col("stack_trace").alias("message"),
    )


def write_failure_notices(runs: DataFrame, folder: PathLike) -> None:
    """Write each notification to ``run-<id>.json``, so that retries are idempotent and raise no duplicate alerts."""
    files = build_failure_notifications(runs).select(
        format_string("run-%d.json", "run_id").alias("path"),
        to_json(struct("*")).alias("text"),
    )
    write_named_files(files, folder, order=[])
