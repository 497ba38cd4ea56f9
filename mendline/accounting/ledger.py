"""The run ledger: a row is opened when a rule has run, and closed when its patch has been loaded."""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, to_json, when

from mendline.functions.text import or_empty
from mendline.functions.times import to_naive_utc, iso_text, timestamp_literal
from mendline.location import PathLike
from mendline.operators.frames import create_local_df
from mendline.operators.joins import salted_join
from mendline.operators.latest import latest_per_key
from mendline.operators.patch import apply_updates
from mendline.sinks.keyed_table import KeyedTable
from mendline.sources.schemas import SCHEMAS

# Status and message values exactly as stored in the ledger and in the loader's records.
STARTED = "STARTED"
SKIPPED = "SKIPPED"
RULE_FAILED = "Failed"
COMPLETED = "COMPLETED"
PARTIAL_FAILURE = "PARTIAL_FAILURE"
FAILURE = "FAILURE"
IN_PROGRESS = "InProgress"
SUCCESSFUL = "Successful"
NO_RECORDS_MESSAGE = "NO RECORDS TO UPDATE"
LOAD_FAILED_MESSAGE = "Failure at Appflow, please check the CSV"

CLOSED_STATUSES = (COMPLETED, PARTIAL_FAILURE, FAILURE)
FAILED_STATUSES = (RULE_FAILED, PARTIAL_FAILURE, FAILURE)

_RESULT_SCHEMA = (
    "automation_name string, total_records bigint, audit_path string, error string"
)
# Keeps ids below 2 ** 53, so any JSON parser can represent them without losing precision.
_IDS_PER_SECOND = 10**6


@dataclass(frozen=True)
class RuleResult:
    """The result of one rule run: either a row count and audit path, or an error message."""

    automation_name: str
    total_records: int | None = None
    audit_path: str | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        return "Completed" if self.error is None else RULE_FAILED


def run_id(rule_name: str, run_time: datetime) -> int:
    """Derive a deterministic ledger id from the rule name and run time, so a retry maps to the same row."""
    utc_time = to_naive_utc(run_time).replace(tzinfo=UTC)
    suffix = (
        zlib.crc32(f"{rule_name} {utc_time.isoformat()}".encode()) % _IDS_PER_SECOND
    )
    return int(utc_time.timestamp()) * _IDS_PER_SECOND + suffix


def open_runs(results: DataFrame, run_time: datetime) -> DataFrame:
    """Build ledger rows from rule results (``id`` and the fields of :class:`RuleResult`)."""
    is_failed = col("error").isNotNull()
    is_skipped = ~is_failed & (col("total_records") == 0)
    return results.select(
        "id",
        "automation_name",
        when(is_failed, RULE_FAILED)
        .when(is_skipped, SKIPPED)
        .otherwise(STARTED)
        .alias("status"),
        timestamp_literal(run_time).alias("start_date"),
        when(is_skipped, timestamp_literal(run_time)).alias("end_date"),
        when(~is_failed, col("total_records")).alias("total_records"),
        when(~is_failed & ~is_skipped, col("audit_path")).alias("s3_file_name"),
        when(is_skipped, NO_RECORDS_MESSAGE)
        .otherwise(col("error"))
        .alias("stack_trace"),
    )


def flatten_executions(executions: DataFrame) -> DataFrame:
    """Replace the ``execution_result`` struct with a top-level ``records_processed`` column."""
    return executions.select("*", "execution_result.records_processed").drop(
        "execution_result"
    )


def match_executions(ledger: DataFrame, executions: DataFrame) -> DataFrame:
    """Match each open run to an execution of its rule: by execution id if one is recorded, otherwise the latest.

    ``state`` indicates whether the load is ``FINISHED``, ``WAITING`` or ``NOT_FOUND``.
    """
    flat_executions = flatten_executions(executions)
    join_key = or_empty(col("execution_id")).alias("wanted")
    runs = ledger.filter(col("status") == STARTED).select(
        col("id").alias("run_id"), "automation_name", "start_date", join_key
    )
    executions_by_id = flat_executions.select("*", join_key).filter(col("wanted") != "")
    latest_executions = latest_per_key(
        flat_executions, ["automation_name"], ["last_updated_at", "execution_id"]
    )
    candidates = executions_by_id.unionByName(
        latest_executions.withColumn("wanted", lit(""))
    )
    status = col("execution_status")
    state = (
        when(status.isNull(), "NOT_FOUND")
        .when(status == IN_PROGRESS, "WAITING")
        .otherwise("FINISHED")
    )
    return salted_join(
        runs, candidates, ["automation_name", "wanted"], "left", by="run_id"
    ).select(
        "run_id",
        "automation_name",
        when(col("wanted") == "", "NEWEST").otherwise("ID").alias("matched_by"),
        "execution_id",
        "execution_status",
        "records_processed",
        state.alias("state"),
        "start_date",
        "last_updated_at",
    )


def close_runs(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the ledger after closing each open run that has a row in ``loads``.

    ``loads`` has ``run_id, execution_id, execution_status, last_updated_at, records_processed, failed_records``.
    """
    load = col("load")
    processed_count = coalesce(load.records_processed, lit(0))
    failed_count = coalesce(load.failed_records, lit(0))
    succeeded = (failed_count == 0) & (load.execution_status == SUCCESSFUL)
    updates = {
        "status": when(succeeded, COMPLETED)
        .when(processed_count == failed_count, FAILURE)
        .otherwise(PARTIAL_FAILURE),
        "end_date": load.last_updated_at,
        "total_records": processed_count,
        "passed_records": processed_count - failed_count,
        "failed_records": when(succeeded, col("failed_records")).otherwise(
            failed_count
        ),
        "stack_trace": when(succeeded, SUCCESSFUL).otherwise(LOAD_FAILED_MESSAGE),
        "execution_id": load.execution_id,
    }
    should_close = load.isNotNull() & (col("status") == STARTED)
    return (
        ledger.join(
            loads.select(col("run_id").alias("id"), struct("*").alias("load")),
            "id",
            "left",
        )
        .withColumns(
            {
                name: when(should_close, value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        .select(*ledger.columns)
    )


def status_messages(executions: DataFrame) -> DataFrame:
    """Serialize each finished execution as a compact JSON ``message`` for downstream systems, including null fields."""
    result = struct(col("execution_result.records_processed").alias("recordsProcessed"))
    message = struct(
        col("execution_id").alias("executionId"),
        col("execution_status").alias("executionStatus"),
        iso_text(col("last_updated_at")).alias("lastUpdatedAt"),
        when(isnotnull("execution_result"), result).alias("executionResult"),
    )
    finished = executions.filter(col("execution_status") != IN_PROGRESS)
    return finished.select(
        "execution_id", to_json(message, {"ignoreNullFields": "false"}).alias("message")
    )


class RunLedger:
    """The ledger table at ``path``, seeded from ``history``. Each update writes only the affected rows."""

    def __init__(
        self, spark: SparkSession, path: PathLike, history: DataFrame | None = None
    ):
        self.table = KeyedTable(spark, path, SCHEMAS["run_ledger"], ["id"])
        self.history = history

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Return all runs, or only those whose ``id`` is in ``ids``."""
        if not self._lacks_history():
            return self.table.read(ids)
        return (
            self.history if ids is None else self.history.join(ids, "id", "left_semi")
        )

    def runs(self, ids: Sequence[int]) -> DataFrame:
        return self.read(
            create_local_df(self.table.spark, [{"id": id} for id in ids], "id bigint")
        )

    def statuses(self, rule_names: Sequence[str], run_time: datetime) -> dict[str, str]:
        """Return the status of each named rule's run at ``run_time``, omitting runs that aren't in the ledger."""
        names_by_id = {run_id(name, run_time): name for name in rule_names}
        existing_runs = (
            self.runs(list(names_by_id))
            .select("id", "automation_name", "status")
            .collect()
        )
        if len(names_by_id) < len(set(rule_names)) or any(
            names_by_id[run.id] != run.automation_name for run in existing_runs
        ):
            raise RuntimeError(
                f"Two runs at {run_time} would share a ledger id; choose another run time"
            )
        return {run.automation_name: run.status for run in existing_runs}

    def open(self, results: Sequence[RuleResult], run_time: datetime) -> None:
        """Upsert a ledger row for each result."""
        rows = [
            {"id": run_id(result.automation_name, run_time), **asdict(result)}
            for result in results
        ]
        new_runs = open_runs(
            create_local_df(self.table.spark, rows, f"id bigint, {_RESULT_SCHEMA}"),
            run_time,
        )
        missing_columns = {
            name: lit(None)
            for name in self.table.schema.names
            if name not in new_runs.columns
        }
        self._store(new_runs.withColumns(missing_columns))

    def record_loads(self, execution_ids: Mapping[int, str]) -> None:
        """Record the loader's execution id for each open run. ``execution_ids`` is keyed by run id.

        A run without an execution id is closed using its rule's latest execution, which may belong to an earlier run.
        """
        started_runs = (
            self.runs(list(execution_ids))
            .filter(col("status") == STARTED)
            .select("id")
            .collect()
        )
        if invalid_ids := execution_ids.keys() - {run.id for run in started_runs}:
            raise ValueError(f"The ledger has no open run {min(invalid_ids)}")
        rows = [
            {"id": id, "new_values": {"execution_id": execution_id}}
            for id, execution_id in execution_ids.items()
        ]
        updates = create_local_df(
            self.table.spark, rows, "id bigint, new_values struct<execution_id: string>"
        )
        self._store(apply_updates(self.runs(list(execution_ids)), updates))

    def close(self, loads: DataFrame) -> None:
        """Close the open runs that have a row in ``loads``. See :func:`close_runs`."""
        runs = self.read(loads.select(col("run_id").alias("id")))
        self._store(close_runs(runs.filter(col("status") == STARTED), loads))

    def _lacks_history(self) -> bool:
        return self.history is not None and self.table.versions.newest() is None

    def _store(self, runs: DataFrame) -> None:
        if self._lacks_history():
            self.table.upsert(self.history)
        self.table.upsert(runs)
