"""Command-line argument parsing. Rule, template and plan names are validated before Spark starts."""

import importlib
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from mendline.archival.templates import TEMPLATES, TERMS
from mendline.cli import commands
from mendline.intake.checks import IntakePolicy
from mendline.plans.registry import all_plans
from mendline.reconciliation.rules import BUILT_IN_RULES, get_rules_by_name


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    sources = [
        getattr(args, name)
        for name in ("tables", "catalog", "database", "files")
        if name in args
    ]
    if sources and not any(sources):
        parser.error(f"{args.job} needs its input, for instance --tables")
    if "rules" in args:
        plugin_rules = [
            rule
            for module in args.plugin
            for rule in importlib.import_module(module).RULES
        ]
        try:
            args.rules = get_rules_by_name(args.rules, [*BUILT_IN_RULES, *plugin_rules])
        except ValueError as error:
            parser.error(str(error))
    if args.command is commands.intake_stream and args.url and not args.files:
        parser.error(
            "intake-stream registers files in a database only from a folder; give --files"
        )
    if args.command is commands.plan:
        if "run_time" in inspect.signature(all_plans()[args.name]).parameters:
            args.run_time = args.run_time or _utc_now()
        elif args.run_time:
            parser.error(
                f"plan {args.name} takes no --run-time; use the job behind it to choose the time"
            )
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="mendline",
        description="CRM reconciliation and back-office data jobs on Spark.",
    )
    subparsers = parser.add_subparsers(
        title="jobs", dest="job", required=True, metavar="JOB"
    )

    def add_job(
        command: Callable, *arg_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        job = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        job.set_defaults(command=command)
        job.add_argument(
            "--log-level",
            choices=("DEBUG", "INFO", "WARNING"),
            default="INFO",
            help="of the job's log",
        )
        for add_arguments in arg_adders:
            add_arguments(job)
        return job

    add_job(commands.publish, _rules, _tables, _output, _run_time, _continuation)
    add_job(commands.dispatch, _rules, _tables, _output, _run_time, _run_ledger)
    add_job(
        commands.reconcile,
        _rules,
        _tables,
        _output,
        _run_time,
        _run_ledger,
        _continuation,
    )
    add_job(commands.apply, _rules, _tables, _output, _run_time, _continuation)
    add_job(commands.stabilize, _rules, _tables, _output, _run_time, _continuation)
    add_job(
        commands.close_runs,
        _tables,
        _make_files_arg_adder("error logs"),
        _output,
        _run_ledger,
    )
    add_job(
        commands.error_reports, _tables, _make_files_arg_adder("error logs"), _output
    )

    job = add_job(
        commands.undo, _rules, _tables, _output, _run_time, _run_ledger, _continuation
    )
    job.add_argument(
        "--applied-at",
        required=True,
        type=datetime.fromisoformat,
        help="run time of the run to undo",
    )

    job = add_job(commands.roll_back, _tables, _output, _run_time, _continuation)
    job.add_argument(
        "--change-log",
        required=True,
        help="Parquet that the plan correction_change_log wrote",
    )

    job = add_job(commands.record_load, _run_ledger)
    job.add_argument("run_id", type=int, help="the run's id, as dispatch reported it")
    job.add_argument("execution_id", help="the id that the loader gave its load")

    job = add_job(commands.audit_diff, _output)
    job.add_argument(
        "earlier", type=date.fromisoformat, help="day of the earlier audit"
    )
    job.add_argument("later", type=date.fromisoformat, help="day of the later audit")

    job = add_job(commands.sync_ledger, _tables, _run_ledger)
    job.add_argument(
        "--url", required=True, help="JDBC address of the database that gets the copy"
    )
    job.add_argument(
        "--table",
        default="run_ledger",
        help="table in that database (default: %(default)s)",
    )

    job = add_job(
        commands.archive,
        _tables,
        _make_files_arg_adder("documents"),
        _output,
        _run_time,
        _continuation,
    )
    template_names = [template.name for template in TEMPLATES]
    job.add_argument(
        "--templates",
        nargs="+",
        choices=template_names,
        default=[TERMS.name],
        help="delivered in this order",
    )
    job.add_argument(
        "--target",
        required=True,
        help="the archive's folder; several templates get one each in it",
    )
    job.add_argument(
        "--source-prefix", help="key prefix of the documents (default: the template's)"
    )
    job.add_argument(
        "--transfer-limit",
        type=int,
        help="the most jobs in one delivery (default: all)",
    )
    job.add_argument(
        "--connections",
        type=int,
        help="the most tasks that copy at a time (default: no limit)",
    )

    job = add_job(commands.check_delivery, _output)
    job.add_argument(
        "--template",
        choices=template_names,
        default=TERMS.name,
        help="default: %(default)s",
    )
    job.add_argument(
        "--delivered-at",
        required=True,
        type=datetime.fromisoformat,
        help="run time of the delivery",
    )

    job = add_job(
        commands.copy_documents, _tables, _make_files_arg_adder("documents"), _output
    )
    job.add_argument(
        "--target",
        required=True,
        help="folder that gets the documents under their keys",
    )

    job = add_job(commands.intake, _tables, _make_files_arg_adder("uploads"), _intake)
    job.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="pass over files uploaded before this ISO time",
    )
    job.add_argument(
        "--requests", help="also load the accepted files' records into this table"
    )
    add_job(
        commands.intake_stream,
        _stream,
        _make_files_arg_adder("uploads"),
        _output,
        _intake,
        _jdbc_properties,
    )

    job = add_job(commands.stream, _stream, _output, _run_time)
    job.add_argument(
        "name", choices=commands.STREAMS, help="the result to keep current"
    )

    job = add_job(
        commands.export,
        _tables,
        _make_files_arg_adder("snapshot descriptions"),
        _run_time,
        _export,
    )
    job.add_argument(
        "--instance",
        required=True,
        help="database instance whose newest snapshot is exported",
    )

    job = add_job(commands.export_live, _run_time, _export, _jdbc_properties)
    job.add_argument(
        "--url", help="JDBC address of the database (default: the session's catalog)"
    )

    job = add_job(commands.plan, _output)
    job.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="for the plans that take one (default: now)",
    )
    job.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="one of: %(choices)s"
    )
    job.add_argument(
        "--tables", required=True, help="folder with a <name>.parquet for each table"
    )
    return parser


def _tables(job: ArgumentParser) -> None:
    source_group = job.add_mutually_exclusive_group()
    source_group.add_argument(
        "--tables", help="folder with a <name>.parquet for each table"
    )
    source_group.add_argument(
        "--catalog", help="catalog database that holds the tables"
    )
    source_group.add_argument(
        "--database", help="JDBC address of a database that holds the tables"
    )
    job.add_argument(
        "--table-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "ACTUAL"),
        help="a table's name there",
    )
    _jdbc_properties(job)


def _jdbc_properties(job: ArgumentParser) -> None:
    job.add_argument(
        "--jdbc-properties",
        help="JSON file of connection properties, such as user and password",
    )


def _make_files_arg_adder(description: str) -> Callable[[ArgumentParser], None]:
    return lambda job: job.add_argument(
        "--files",
        help=f"folder of the {description} (default: the stored_object table)",
    )


def _output(job: ArgumentParser) -> None:
    job.add_argument(
        "--output", required=True, help="folder for the job's results and state"
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(microsecond=0)


def _run_time(job: ArgumentParser) -> None:
    help_text = "ISO time, UTC unless it has a zone (default: now); repeat it to finish a stopped run"
    job.add_argument(
        "--run-time", type=datetime.fromisoformat, default=_utc_now(), help=help_text
    )


def _rules(job: ArgumentParser) -> None:
    job.add_argument(
        "rules",
        nargs="+",
        metavar="RULE",
        help=", ".join(rule.name for rule in BUILT_IN_RULES),
    )
    job.add_argument(
        "--plugin",
        action="append",
        default=[],
        metavar="MODULE",
        help="module with more RULES",
    )
    job.add_argument(
        "--strict", action="store_true", help="fail a rule that meets a malformed time"
    )
    job.add_argument(
        "--codes", help="JSON file of the CRM codes that differ from the standard ones"
    )
    job.add_argument(
        "--fallback-to-created",
        action="store_true",
        help="date an asset by its creation if its contract has no start",
    )
    job.add_argument(
        "--reason-limit",
        type=int,
        help="the most default termination reasons in a run (default: all)",
    )


def _run_ledger(job: ArgumentParser) -> None:
    job.add_argument(
        "--ledger",
        required=True,
        help="folder of the run ledger; it starts from run_ledger, if any",
    )


def _continuation(job: ArgumentParser) -> None:
    help_text = (
        "start from the table versions that earlier runs left in the output folder"
    )
    job.add_argument(
        "--continue", dest="continued", action="store_true", help=help_text
    )


def _intake(job: ArgumentParser) -> None:
    job.add_argument("--ledger", required=True, help="folder of the intake ledger")
    job.add_argument("--error-folder", required=True, help="folder for rejected files")
    job.add_argument(
        "--row-limit",
        type=int,
        default=IntakePolicy.row_limit,
        help="default: %(default)s",
    )
    job.add_argument(
        "--url",
        help="JDBC address of a database in which the files are registered as well",
    )
    job.add_argument(
        "--table",
        default="intake_ledger",
        help="table in that database (default: %(default)s)",
    )


def _export(job: ArgumentParser) -> None:
    job.add_argument(
        "--schemas", nargs="+", required=True, help="schemas whose tables are exported"
    )
    job.add_argument("--target", required=True, help="folder of the exports")


def _stream(job: ArgumentParser) -> None:
    job.add_argument(
        "--tables",
        help="folder in which each table's files arrive under <name>.parquet",
    )
    job.add_argument(
        "--interval",
        help="how often to look for arrivals, such as '1 minute' (default: catch up once)",
    )
