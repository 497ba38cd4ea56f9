"""Plans for the run ledger and the loader's executions and error logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mendline.accounting import health, refusals
from mendline.accounting.closing import finalize_completed_runs
from mendline.accounting.error_logs import ParsedErrorLogs, count_failures_by_execution
from mendline.accounting.error_reports import report_all_load_errors
from mendline.accounting.ledger import RunLedger, match_executions, status_messages
from mendline.accounting.message_groups import group_messages
from mendline.accounting.notices import build_failure_notifications
from mendline.plans.defaults import RUN_TIME, bucket, write_and_reload
from mendline.scratch import new_scratch_folder
from mendline.sources.objects import Bucket
from mendline.sources.tables import Tables


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.in_folder(spark, data_dir)["run_ledger"]


def _read_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.in_folder(spark, data_dir)["load_execution"]


def _get_log_store(spark: SparkSession, data_dir: str) -> Bucket:
    return bucket(spark, data_dir, "errors")


def _read_error_logs(spark: SparkSession, data_dir: str) -> ParsedErrorLogs:
    return ParsedErrorLogs.parse(_get_log_store(spark, data_dir).lines())


def close_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the open runs whose load has finished, and return the full ledger."""
    folder = new_scratch_folder(spark, "closing")
    ledger = RunLedger(spark, folder / "ledger", _read_ledger(spark, data_dir))
    finalize_completed_runs(
        ledger,
        _read_executions(spark, data_dir),
        _get_log_store(spark, data_dir),
        folder,
    )
    return ledger.read()


def load_error_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV of rejected records for each execution with an error log, and return a summary of the files."""
    return report_all_load_errors(
        _get_log_store(spark, data_dir), new_scratch_folder(spark, "load-errors")
    )


def flatten_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rejected record and error, with their fields merged."""
    return (
        _read_error_logs(spark, data_dir)
        .entries()
        .select("execution_id", "record", "fields")
    )


def load_error_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the log lines and elements that can't be parsed."""
    return write_and_reload("log-rejects", _read_error_logs(spark, data_dir).rejects())


def load_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log objects, errors and rejected records per execution."""
    return count_failures_by_execution(
        _read_executions(spark, data_dir), _get_log_store(spark, data_dir)
    )


def match_run_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open run to its execution, and flag whether the run can be closed."""
    matches_df = match_executions(
        _read_ledger(spark, data_dir), _read_executions(spark, data_dir)
    )
    return matches_df.drop("start_date", "last_updated_at")


def doubtful_run_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open runs matched to a load that probably belongs to another run."""
    return health.find_suspect_matches(
        _read_ledger(spark, data_dir), _read_executions(spark, data_dir)
    )


def execution_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each finished execution's status message as a JSON line, and return the messages."""
    messages_df = status_messages(_read_executions(spark, data_dir))
    messages_df.select("message").write.text(
        new_scratch_folder(spark, "status-messages").uri
    )
    return messages_df


def run_failure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a notification for each fully or partially failed run, including the stage that failed."""
    return build_failure_notifications(_read_ledger(spark, data_dir))


def latest_run_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run per rule and day."""
    return health.get_latest_daily_runs(_read_ledger(spark, data_dir))


def rule_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcomes, volumes and the rolling 7-day failure rate per rule and day."""
    return health.compute_daily_health(_read_ledger(spark, data_dir))


def rule_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive unsuccessful runs for each rule."""
    return health.find_failure_streaks(_read_ledger(spark, data_dir))


def ledger_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each closed run's counts match the loader's, are swapped, or differ."""
    failure_counts_df = _read_error_logs(spark, data_dir).failure_counts()
    return health.reconcile_run_counts(
        _read_ledger(spark, data_dir),
        _read_executions(spark, data_dir),
        failure_counts_df,
    )


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's fixed overhead and per-record load time."""
    return health.fit_load_durations(_read_ledger(spark, data_dir))


def overdue_open_runs(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find open runs that are well past their expected load completion time."""
    return health.find_overdue_runs(_read_ledger(spark, data_dir), run_time)


def repeat_load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records rejected by multiple executions, with their error codes."""
    return refusals.find_repeatedly_rejected_records(
        _read_error_logs(spark, data_dir).refusals(_read_executions(spark, data_dir))
    )


def approx_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches of rejected records, and estimate distinct counts by day, month and overall."""
    sketches_df = refusals.build_daily_hll_sketches(
        _read_error_logs(spark, data_dir).refusals(_read_executions(spark, data_dir))
    )
    return refusals.estimate_rejected_records(
        write_and_reload("refusal-sketches", sketches_df)
    )


def error_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the loader's error messages by cause."""
    return group_messages(_read_error_logs(spark, data_dir).entries())
