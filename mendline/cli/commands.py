"""Handlers for the CLI subcommands."""

from argparse import Namespace
from dataclasses import asdict, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mendline.accounting import database_sync
from mendline.accounting.closing import finalize_completed_runs
from mendline.accounting.error_reports import report_all_load_errors
from mendline.accounting.ledger import FAILED_STATUSES, RunLedger
from mendline.accounting.notices import write_failure_notices
from mendline.archival.delivery import Archiver, DatabaseArchiver, copy_ready_documents
from mendline.archival.templates import get_template
from mendline.archival.verification import INTACT, verify_delivery
from mendline.intake.checks import IntakePolicy
from mendline.intake.inbox import Inbox
from mendline.intake.job import take_in
from mendline.intake.ledger import IntakeLedger
from mendline.intake.requests import read_requests, upsert_requests
from mendline.location import resolve_location
from mendline.plans.registry import all_plans
from mendline.reconciliation import follow_up, full_run, patching, publishing, rollback
from mendline.reconciliation.changes import build_undo_rule
from mendline.reconciliation.publishing import OutputFolder
from mendline.reconciliation.settings import CrmCodes, RunSettings
from mendline.session import run_concurrently
from mendline.sinks.file_copy import COPIED
from mendline.sinks.versions import VersionedTable
from mendline.snapshots.export import export_catalog, export_snapshot
from mendline.sources.catalog import SessionCatalog
from mendline.sources.database import Database
from mendline.sources.objects import Bucket, Folder, ObjectStore, uploaded_since
from mendline.sources.tables import Tables, stream_table
from mendline.streaming.archival import archival_queue
from mendline.streaming.corrections import activation_patches, termination_reasons
from mendline.streaming.intake import (
    build_intake_stream,
    hourly_intake,
    upload_bursts,
    build_inbox_polling_stream,
)
from mendline.streaming.loads import error_counts, run_completions
from mendline.streaming.runner import StreamJob

STREAMS = (
    "activation-patches",
    "termination-reasons",
    "error-counts",
    "run-completions",
    "archival-queue",
    "hourly-intake",
    "upload-bursts",
)


class CommandResult(NamedTuple):
    report: Any
    failed: bool = False


def publish(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run rules and publish their audit and patch files."""
    rule_args = (
        _load_tables(spark, args),
        OutputFolder(spark, args.output),
        _build_run_settings(spark, args),
    )
    results = run_concurrently(
        spark, [partial(publishing.run_rule, rule, *rule_args) for rule in args.rules]
    )
    report = [{"status": result.status, **asdict(result)} for result in results]
    return CommandResult(report, any(result.error for result in results))


def dispatch(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish rule outputs for an external loader and open their runs in the ledger."""
    output = OutputFolder(spark, args.output)
    ledger = _open_run_ledger(spark, args)
    runs = publishing.dispatch(
        args.rules,
        _load_tables(spark, args),
        output,
        ledger,
        _build_run_settings(spark, args),
    )
    write_failure_notices(runs, output / "notices")
    return _build_runs_result(runs)


def record_load(spark: SparkSession, args: Namespace) -> CommandResult:
    """Record the external loader's execution ID for an open run, so the run can be closed from its result."""
    RunLedger(spark, args.ledger).record_loads({args.run_id: args.execution_id})
    return CommandResult({"id": args.run_id, "execution_id": args.execution_id})


def reconcile(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish rule outputs, apply their patches, and open and close their runs in the ledger."""
    output = OutputFolder(spark, args.output)
    ledger = _open_run_ledger(spark, args)
    return _build_runs_result(
        full_run.reconcile(
            args.rules,
            _load_tables(spark, args),
            output,
            ledger,
            _build_run_settings(spark, args),
        )
    )


def undo(spark: SparkSession, args: Namespace) -> CommandResult:
    """Restore the values overwritten by an earlier reconcile run, skipping records modified since."""
    output = OutputFolder(spark, args.output)
    ledger = _open_run_ledger(spark, args)
    undo_rules = [build_undo_rule(rule, output, args.applied_at) for rule in args.rules]
    return _build_runs_result(
        full_run.reconcile(
            undo_rules,
            _load_tables(spark, args),
            output,
            ledger,
            _build_run_settings(spark, args),
        )
    )


def roll_back(spark: SparkSession, args: Namespace) -> CommandResult:
    """Restore the previous values from a stored change log, skipping records modified since."""
    change_log = spark.read.parquet(args.change_log)
    output = OutputFolder(spark, args.output)
    results = rollback.roll_back(
        change_log, _load_tables(spark, args), output, RunSettings(args.run_time).tag
    )
    counts = dict(
        results.select("table_name", "record_id", "outcome")
        .distinct()
        .groupBy("outcome")
        .count()
        .collect()
    )
    return CommandResult(counts, rollback.CONFLICT in counts)


def apply(spark: SparkSession, args: Namespace) -> CommandResult:
    """Apply the rules' published patch files, for example after manual review."""
    tables = _load_tables(spark, args)
    output = OutputFolder(spark, args.output)
    tag = f"{_build_run_settings(spark, args).tag} from files"
    tasks = [
        partial(patching.assess_patch_file, rule, tables, output, tag)
        for rule in args.rules
    ]
    assessments = run_concurrently(spark, tasks)
    patching.write_patched_tables(assessments, tables, output, tag)
    report = {
        a.rule.name: {"changed": a.records_changed, "refused": a.refused_rows}
        for a in assessments
    }
    return CommandResult(report, any(a.refused_rows for a in assessments))


def audit_diff(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compare two daily audits and store which activation findings are new, fixed or still open."""
    output = OutputFolder(spark, args.output)
    table = VersionedTable(spark, output / f"audit-changes/{args.earlier}_{args.later}")
    changes = table.read(
        table.write(follow_up.get_activation_changes(output, args.earlier, args.later))
    )
    return CommandResult(dict(changes.groupBy("change").count().collect()))


def stabilize(spark: SparkSession, args: Namespace) -> CommandResult:
    """Find and apply corrections iteratively until the data converges."""
    output = OutputFolder(spark, args.output)
    iterations = patching.correct_until_stable(
        args.rules, _load_tables(spark, args), output, _build_run_settings(spark, args)
    )
    return CommandResult(_collect_as_dicts(iterations))


def close_runs(spark: SparkSession, args: Namespace) -> CommandResult:
    """Close the open runs whose load has finished, and write their error reports."""
    executions = _load_tables(spark, args)["load_execution"]
    error_logs = _store(spark, args, "errors")
    return CommandResult(
        {
            "closed": finalize_completed_runs(
                _open_run_ledger(spark, args), executions, error_logs, args.output
            )
        }
    )


def error_reports(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write a CSV of rejected records for every execution that has an error log."""
    return CommandResult(
        {
            "reports": report_all_load_errors(
                _store(spark, args, "errors"), args.output
            ).count()
        }
    )


def sync_ledger(spark: SparkSession, args: Namespace) -> CommandResult:
    """Sync the run ledger to a table in a relational database."""
    database_sync.sync_ledger(
        _open_run_ledger(spark, args).read(),
        _open_database(spark, args, args.url),
        args.table,
    )
    return CommandResult({"synced": args.table})


def archive(spark: SparkSession, args: Namespace) -> CommandResult:
    """Deliver documents and their manifest to the archive, update the jobs, and write the marker file."""
    source = _store(spark, args, "documents")
    archiver_args = source, args.output, args.run_time, args.connections
    if args.database:
        archiver = DatabaseArchiver(
            _open_database(spark, args, args.database),
            *archiver_args,
            dict(args.table_name),
        )
    else:
        archiver = Archiver(_load_tables(spark, args), *archiver_args)
    templates = [get_template(name) for name in args.templates]
    if args.source_prefix is not None:
        templates = [
            replace(template, source_prefix=args.source_prefix)
            for template in templates
        ]
    if len(templates) == 1:
        deliveries = [archiver.deliver(templates[0], args.target, args.transfer_limit)]
    else:
        deliveries = archiver.deliver_all(args.target, templates, args.transfer_limit)
    return CommandResult(
        [delivery.summary() for delivery in deliveries],
        any(delivery.failed for delivery in deliveries),
    )


def check_delivery(spark: SparkSession, args: Namespace) -> CommandResult:
    """Verify a delivery's archived files against the checksums recorded at copy time."""
    table = VersionedTable(spark, resolve_location(spark, args.output) / "checks")
    version = table.write(
        verify_delivery(
            spark, args.output, get_template(args.template), args.delivered_at
        )
    )
    counts = dict(table.read(version).groupBy("finding").count().collect())
    return CommandResult(counts, any(finding != INTACT for finding in counts))


def copy_documents(spark: SparkSession, args: Namespace) -> CommandResult:
    """Copy the documents of all ready jobs, and store each file's outcome and checksum."""
    jobs = _load_tables(spark, args)["doc_job"]
    source = _store(spark, args, "documents")
    outcomes = copy_ready_documents(
        jobs, source, args.target, VersionedTable(spark, args.output)
    )
    counts = dict(outcomes.groupBy("outcome").count().collect())
    return CommandResult(counts, any(outcome != COPIED for outcome in counts))


def intake(spark: SparkSession, args: Namespace) -> CommandResult:
    """Register valid uploads in the intake ledger and quarantine invalid ones."""
    uploads = _store(spark, args, "intake").uploads(uploaded_since(args.since))
    policy = IntakePolicy(args.row_limit)
    ledger = IntakeLedger(spark, args.ledger)
    result = take_in(uploads, ledger, args.error_folder, policy)
    if args.url:
        ledger.sync_to(_open_database(spark, args, args.url), args.table)
    if args.requests:
        upsert_requests(
            read_requests(uploads, policy), VersionedTable(spark, args.requests)
        )
    report = {
        "accepted": result.accepted,
        "rejected": result.rejected,
        "failed_copies": result.failed_copies,
    }
    return CommandResult(report, result.failed_copies > 0)


def intake_stream(spark: SparkSession, args: Namespace) -> CommandResult:
    """Register or quarantine uploads as they arrive."""
    ledger = IntakeLedger(spark, args.ledger)
    policy = IntakePolicy(args.row_limit)
    if not args.files:
        uploads = _stream_uploads(spark, args, "intake")
        return _run_stream(
            build_intake_stream(
                uploads, ledger, args.error_folder, args.output, policy
            ),
            args,
        )
    database = _open_database(spark, args, args.url) if args.url else None
    inbox = Inbox(
        Folder(spark, args.files),
        ledger,
        args.error_folder,
        policy,
        database,
        args.table,
    )
    return _run_stream(build_inbox_polling_stream(inbox, args.output), args)


def stream(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a streaming job that incrementally updates a patch, a queue or monitoring metrics."""
    tables = Tables.in_folder(spark, args.tables)
    settings = RunSettings(args.run_time)
    read_stream = partial(stream_table, spark, args.tables)
    match args.name:
        case "activation-patches":
            job = activation_patches(
                read_stream("crm_asset"), tables, args.output, settings
            )
        case "termination-reasons":
            job = termination_reasons(
                read_stream("crm_order"), tables, args.output, settings
            )
        case "error-counts":
            job = error_counts(_stream_uploads(spark, args, "errors"), args.output)
        case "run-completions":
            job = run_completions(
                read_stream("run_ledger"), read_stream("load_execution"), args.output
            )
        case "archival-queue":
            job = archival_queue(
                read_stream("doc_job"), tables["doc_meta"], args.output, args.run_time
            )
        case "hourly-intake":
            job = hourly_intake(_stream_uploads(spark, args, "intake"), args.output)
        case "upload-bursts":
            job = upload_bursts(_stream_uploads(spark, args, "intake"), args.output)
    return _run_stream(job, args)


def export(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export the selected schemas from an instance's latest snapshot as Parquet."""
    descriptions = _store(spark, args, "snapshots").uploads()
    tables = _load_tables(spark, args)
    exported = _collect_as_dicts(
        export_snapshot(
            descriptions,
            tables,
            args.instance,
            args.schemas,
            args.target,
            args.run_time,
        )
    )
    return CommandResult(exported, failed=not exported)


def export_live(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export all current tables in the selected schemas from a database or, by default, the session catalog."""
    catalog = (
        _open_database(spark, args, args.url) if args.url else SessionCatalog(spark)
    )
    exported = _collect_as_dicts(
        export_catalog(spark, catalog, args.schemas, args.target, args.run_time)
    )
    return CommandResult(exported, failed=not exported)


def plan(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a predefined plan and write its result as Parquet to a new folder."""
    plan_kwargs = {"run_time": args.run_time} if args.run_time else {}
    all_plans()[args.name](spark, args.tables, **plan_kwargs).write.parquet(args.output)
    return CommandResult({"written": args.output})


def _build_run_settings(spark: SparkSession, args: Namespace) -> RunSettings:
    codes = CrmCodes.from_json(
        resolve_location(spark, args.codes).read_json() if args.codes else {}
    )
    return RunSettings(
        args.run_time, args.strict, args.fallback_to_created, codes, args.reason_limit
    )


def _open_database(spark: SparkSession, args: Namespace, url: str) -> Database:
    return Database(
        spark,
        url,
        (
            resolve_location(spark, args.jdbc_properties).read_json()
            if args.jdbc_properties
            else {}
        ),
    )


def _load_tables(spark: SparkSession, args: Namespace) -> Tables:
    if args.tables:
        tables = Tables.in_folder(spark, args.tables)
    elif args.database:
        tables = _open_database(spark, args, args.database).tables(
            dict(args.table_name)
        )
    else:
        tables = Tables.in_catalog(spark, args.catalog, dict(args.table_name))
    return (
        tables.continued_from(resolve_location(spark, args.output) / "tables")
        if vars(args).get("continued")
        else tables
    )


def _store(spark: SparkSession, args: Namespace, bucket: str) -> ObjectStore:
    return (
        Folder(spark, args.files)
        if args.files
        else Bucket(_load_tables(spark, args)["stored_object"], bucket)
    )


def _stream_uploads(spark: SparkSession, args: Namespace, bucket: str) -> DataFrame:
    return Bucket(stream_table(spark, args.tables, "stored_object"), bucket).uploads()


def _open_run_ledger(spark: SparkSession, args: Namespace) -> RunLedger:
    tables = _load_tables(spark, args)
    return RunLedger(
        spark, args.ledger, tables["run_ledger"] if "run_ledger" in tables else None
    )


def _collect_as_dicts(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a job summary to the driver. It is small, with one row per rule or table."""
    return [row.asDict() for row in summary.collect()]


def _build_runs_result(runs: DataFrame) -> CommandResult:
    report = _collect_as_dicts(runs)
    return CommandResult(
        report, any(run["status"] in FAILED_STATUSES for run in report)
    )


def _run_stream(job: StreamJob, args: Namespace) -> CommandResult:
    job.start(args.interval).awaitTermination()
    return CommandResult({"rows": job.read().count()})
