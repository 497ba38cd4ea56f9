"""Close all open runs whose load has finished in a single batch, instead of polling each run."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mendline.accounting.error_logs import ParsedErrorLogs, with_execution_id
from mendline.accounting.error_reports import report_load_errors
from mendline.accounting.ledger import STARTED, RunLedger, close_runs, match_executions
from mendline.accounting.notices import write_failure_notices
from mendline.location import PathLike, resolve_location
from mendline.operators.joins import prefilter_by_keys, salted_join
from mendline.scratch import materialize, materialize_with_metrics
from mendline.session import run_concurrently
from mendline.sources.objects import ObjectStore


def finalize_completed_runs(
    ledger: RunLedger, executions: DataFrame, log_store: ObjectStore, folder: PathLike
) -> int:
    """Write error reports and failure notifications for runs with a finished load, close them, and return the count.

    Only those runs' logs are parsed. The ledger is updated last, so an interrupted call leaves the runs open
    and a retry rewrites their files.
    """
    spark = executions.sparkSession
    matches = match_executions(ledger.read(), executions)
    finished_runs, metrics = materialize_with_metrics(
        matches.filter(col("state") == "FINISHED")
    )
    if not metrics["rows"]:
        return 0

    def filter_to_finished(logs: DataFrame) -> DataFrame:
        candidate_logs = prefilter_by_keys(
            with_execution_id(logs), finished_runs, "execution_id"
        )
        finished_ids = finished_runs.select("execution_id").distinct()
        return salted_join(
            candidate_logs, finished_ids, "execution_id", "left_semi", by="object_key"
        )

    def count_failures_and_notify(logs: ParsedErrorLogs) -> DataFrame:
        loads = materialize(
            salted_join(
                finished_runs,
                logs.failure_counts(),
                "execution_id",
                "left",
                by="run_id",
            )
        )
        started_runs = ledger.read().filter(col("status") == STARTED)
        write_failure_notices(
            close_runs(started_runs, loads), resolve_location(spark, folder) / "notices"
        )
        return loads

    parsed_logs = ParsedErrorLogs.parse(log_store.lines(filter_to_finished)).stored()
    write_reports = partial(
        report_load_errors, parsed_logs, filter_to_finished(log_store.listing()), folder
    )
    loads_with_counts, _ = run_concurrently(
        spark, [partial(count_failures_and_notify, parsed_logs), write_reports]
    )
    ledger.close(loads_with_counts)
    return metrics["rows"]
