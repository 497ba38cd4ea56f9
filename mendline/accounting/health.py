"""Rule health metrics and consistency checks for the run ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    unix_date,
    when,
)

from mendline.accounting.ledger import (
    CLOSED_STATUSES,
    COMPLETED,
    SKIPPED,
    STARTED,
    FAILED_STATUSES,
    flatten_executions,
    match_executions,
)
from mendline.functions.times import seconds_between, timestamp_literal
from mendline.operators.joins import salted_join, skew_join
from mendline.operators.latest import latest_per_key
from mendline.operators.ordering import running_total
from mendline.scratch import materialize


def _coalesce_zero(column_name: str) -> Column:
    return coalesce(column_name, lit(0))


def get_latest_daily_runs(ledger: DataFrame) -> DataFrame:
    """Return the latest run per rule and day, whose audit file supersedes earlier ones, with that day's run count."""
    runs = ledger.select(
        "automation_name",
        col("start_date").cast("date").alias("run_day"),
        col("id").alias("run_id"),
        "start_date",
        "status",
        "total_records",
    )
    return latest_per_key(
        runs,
        ["automation_name", "run_day"],
        ["start_date", "run_id"],
        runs=count(lit(1)),
    )


def compute_daily_health(ledger: DataFrame) -> DataFrame:
    """Aggregate run outcomes and record counts per rule and day, with a rolling 7-day record failure rate."""
    status = col("status")
    daily_stats = ledger.groupBy(
        "automation_name", col("start_date").cast("date").alias("run_day")
    ).agg(
        count(lit(1)).alias("runs"),
        count_if(status == COMPLETED).alias("completed"),
        count_if(status.isin(*FAILED_STATUSES)).alias("troubled"),
        count_if(status == SKIPPED).alias("skipped"),
        count_if(status == STARTED).alias("still_open"),
        F.sum(_coalesce_zero("total_records")).alias("total_records"),
        F.sum(_coalesce_zero("failed_records")).alias("failed_records"),
    )
    # Each window partition has one row per calendar day, regardless of how many runs the rule has.
    window_7d = (
        Window.partitionBy("automation_name")
        .orderBy(unix_date("run_day"))
        .rangeBetween(-6, 0)
    )
    failure_rate = try_divide(
        F.sum("failed_records").over(window_7d), F.sum("total_records").over(window_7d)
    )
    return daily_stats.withColumn("failed_share_7d", failure_rate)


def find_failure_streaks(ledger: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find streaks of consecutive failed runs per rule. Open runs neither extend nor break a streak.

    Uses gaps-and-islands grouping: failed runs in the same streak have the same number of preceding non-failed
    runs. A streak is ``ongoing`` if that number equals the rule's total of non-failed runs.
    """
    ended_runs = ledger.filter(col("status") != STARTED).select(
        "automation_name",
        "start_date",
        "id",
        col("status").isin(*FAILED_STATUSES).alias("bad"),
    )
    runs_with_totals = running_total(
        ended_runs,
        ~col("bad"),
        ["automation_name"],
        ["start_date", "id"],
        "good_before",
        "good_in_all",
    )
    sort_key = struct("start_date", "id")
    return (
        runs_with_totals.filter("bad")
        .groupBy("automation_name", "good_before", "good_in_all")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count(lit(1)).alias("runs"),
        )
        .filter(col("runs") >= min_runs)
        .select(
            "automation_name",
            col("first.id").alias("first_run_id"),
            col("last.id").alias("last_run_id"),
            col("first.start_date").alias("first_start"),
            col("last.start_date").alias("last_start"),
            "runs",
            (col("good_before") == col("good_in_all")).alias("ongoing"),
        )
    )


def reconcile_run_counts(
    ledger: DataFrame, executions: DataFrame, failure_counts: DataFrame
) -> DataFrame:
    """Reconcile each closed run's passed and failed counts with the loader's execution record and error logs."""
    join_keys = ["execution_id", "automation_name"]
    loader_counts = (
        flatten_executions(executions)
        .join(failure_counts, "execution_id", "left")
        .select(
            *join_keys,
            (
                _coalesce_zero("records_processed") - _coalesce_zero("failed_records")
            ).alias("true_passed"),
            _coalesce_zero("failed_records").alias("true_failed"),
        )
    )
    runs = ledger.filter(col("status").isin(*CLOSED_STATUSES)).select(
        *join_keys,
        col("id").alias("run_id"),
        _coalesce_zero("passed_records").alias("stored_passed"),
        _coalesce_zero("failed_records").alias("stored_failed"),
    )
    stored_counts = array("stored_passed", "stored_failed")
    match_status = (
        when(isnull("true_failed"), "NO_EXECUTION")
        .when(stored_counts == array("true_passed", "true_failed"), "AGREES")
        .when(stored_counts == array("true_failed", "true_passed"), "SWAPPED")
        .otherwise("DIFFERS")
    )
    return (
        salted_join(runs, loader_counts, join_keys, "left", by="run_id")
        .drop(*join_keys)
        .withColumn("verdict", match_status)
    )


def find_suspect_matches(ledger: DataFrame, executions: DataFrame) -> DataFrame:
    """Find open runs that are probably matched to the wrong load, with the first applicable reason in ``doubt``.

    The load either ended before the run started (``ENDED_BEFORE_RUN``), was already used to close another run
    (``CLOSED_ANOTHER``), or matches several open runs (``SHARED``).
    """
    join_keys = ["automation_name", "execution_id"]
    finished_runs = materialize(
        match_executions(ledger, executions).filter(col("state") == "FINISHED")
    )
    closed_runs = ledger.filter(col("status").isin(*CLOSED_STATUSES))
    run_counts = (
        finished_runs.select(*join_keys, lit(True).alias("open"))
        .unionByName(closed_runs.select(*join_keys, lit(False).alias("open")))
        .groupBy(*join_keys)
        .agg(
            count_if("open").alias("open_runs"),
            count_if(~col("open")).alias("closed_runs"),
        )
    )
    reason = (
        when(col("last_updated_at") < col("start_date"), "ENDED_BEFORE_RUN")
        .when(col("closed_runs") > 0, "CLOSED_ANOTHER")
        .when(col("open_runs") > 1, "SHARED")
    )
    return (
        salted_join(finished_runs, run_counts, join_keys, by="run_id")
        .select(
            "run_id",
            *join_keys,
            "matched_by",
            "open_runs",
            "closed_runs",
            reason.alias("doubt"),
        )
        .filter(isnotnull("doubt"))
    )


def fit_load_durations(ledger: DataFrame) -> DataFrame:
    """Fit a linear regression of load time on patch size per rule. Coefficients are null without two distinct sizes."""
    size = col("total_records")
    seconds = seconds_between(col("start_date"), col("end_date")).cast("double")
    sizes_differ = F.min(size) < F.max(size)
    return (
        ledger.filter(
            (col("status") == COMPLETED) & isnotnull("end_date") & size.isNotNull()
        )
        .groupBy("automation_name")
        .agg(
            count(lit(1)).alias("runs"),
            when(sizes_differ, regr_intercept(seconds, size)).alias("base_seconds"),
            when(sizes_differ, regr_slope(seconds, size)).alias("seconds_per_record"),
        )
    )


def find_overdue_runs(
    ledger: DataFrame,
    now: datetime,
    tolerance: float = 3.0,
    default_seconds: float = 3600,
) -> DataFrame:
    """Find runs that have been open for more than ``tolerance`` times the expected load time for their size.

    ``basis`` is ``FITTED`` if the expected time comes from the rule's regression. If the regression or the run's
    size is missing, or the prediction isn't positive, ``default_seconds`` is used and ``basis`` is ``DEFAULT``.
    """
    predicted_seconds = col("base_seconds") + col("seconds_per_record") * col(
        "total_records"
    )
    return (
        skew_join(
            ledger.filter(col("status") == STARTED),
            fit_load_durations(ledger),
            "automation_name",
            "left",
        )
        .select(
            col("id").alias("run_id"),
            "automation_name",
            "total_records",
            seconds_between(col("start_date"), timestamp_literal(now))
            .cast("double")
            .alias("open_seconds"),
            when(predicted_seconds > 0, predicted_seconds)
            .otherwise(default_seconds)
            .alias("expected_seconds"),
            when(predicted_seconds > 0, "FITTED").otherwise("DEFAULT").alias("basis"),
        )
        .filter(col("open_seconds") > tolerance * col("expected_seconds"))
    )
