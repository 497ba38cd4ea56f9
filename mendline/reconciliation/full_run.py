"""End-to-end reconciliation run that applies patches with Spark instead of the external loader."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, map_from_arrays

from mendline.accounting.error_reports import write_error_reports
from mendline.accounting.ledger import STARTED, SUCCESSFUL, RunLedger, run_id
from mendline.accounting.notices import write_failure_notices
from mendline.functions.json_text import merge_members
from mendline.functions.times import format_run_timestamp
from mendline.operators.frames import create_local_df, union_all
from mendline.reconciliation.patching import (
    PatchAssessment,
    assess,
    require_targets,
    write_patched_tables,
)
from mendline.reconciliation.publishing import OutputFolder, dispatch
from mendline.reconciliation.rules import Rule
from mendline.reconciliation.settings import RunSettings
from mendline.session import run_concurrently
from mendline.sources.tables import Tables

_LOAD_SCHEMA = """
    run_id bigint, execution_id string, execution_status string, last_updated_at timestamp_ntz,
    records_processed bigint, failed_records bigint, changed_records bigint
"""


def reconcile(
    rules: Sequence[Rule],
    tables: Tables,
    output: OutputFolder,
    ledger: RunLedger,
    settings: RunSettings,
) -> DataFrame:
    """Run a full reconciliation and return the ledger rows with their ``changed_records`` counts.

    The stages are: evaluate rules, publish findings, open ledger rows, apply patches, write error reports and
    close the ledger rows. All rules read the unpatched input tables. Each stage persists its result keyed by
    run time, so a rerun with the same run time resumes at the first stage that has no stored result.
    """
    require_targets(rules)
    spark, tag = tables.spark, settings.tag
    dispatch(rules, tables, output, ledger, settings)
    statuses = ledger.statuses([rule.name for rule in rules], settings.run_time)

    def assess_published_patch(rule: Rule) -> PatchAssessment:
        store = output.findings(rule)
        if (version := store.newest(tag)) is None:
            raise FileNotFoundError(
                f"The ledger has this run of {rule.name}, but {output.root} lacks its findings"
            )
        return assess(rule, rule.patch(store.read(version)), tables, output, tag)

    rules_to_load = [
        rule
        for rule in rules
        if statuses[rule.name] == STARTED or output.assessment(rule).newest(tag)
    ]
    assessments = run_concurrently(
        spark, [partial(assess_published_patch, rule) for rule in rules_to_load]
    )
    loads_df = create_local_df(
        spark, [_build_load_record(a, settings) for a in assessments], _LOAD_SCHEMA
    )

    if STARTED in statuses.values():
        run_concurrently(
            spark,
            [
                partial(write_patched_tables, assessments, tables, output, tag),
                partial(_write_rejection_reports, assessments, output, settings),
            ],
        )
        ledger.close(loads_df)

    runs_df = ledger.runs([run_id(rule.name, settings.run_time) for rule in rules])
    write_failure_notices(runs_df, output / "notices")
    change_counts_df = loads_df.select(col("run_id").alias("id"), "changed_records")
    return runs_df.join(change_counts_df, "id", "left").fillna({"changed_records": 0})


def _build_execution_id(rule: Rule, settings: RunSettings) -> str:
    return f"{rule.name}-{format_run_timestamp(settings.run_time)}"


def _build_load_record(assessment: PatchAssessment, settings: RunSettings) -> dict:
    """Build the load result that an external loader would report for the patch."""
    return {
        "run_id": run_id(assessment.rule.name, settings.run_time),
        "execution_id": _build_execution_id(assessment.rule, settings),
        "execution_status": SUCCESSFUL,
        "last_updated_at": settings.run_time,
        "records_processed": assessment.patch_rows,
        "failed_records": assessment.refused_rows,
        "changed_records": assessment.records_changed,
    }


def _write_rejection_reports(
    assessments: Sequence[PatchAssessment], output: OutputFolder, settings: RunSettings
) -> None:
    """Write each rule's rejected rows in the loader's error report format."""

    def to_report_entries(assessment: PatchAssessment) -> DataFrame:
        columns = assessment.rejects.columns
        field_map = map_from_arrays(
            lit(columns), array(*(col(name).cast("string") for name in columns))
        )
        return assessment.rejects.select(
            lit(_build_execution_id(assessment.rule, settings)).alias("execution_id"),
            merge_members(field_map).alias("fields"),
        )

    if assessments_with_rejects := [a for a in assessments if a.refused_rows]:
        write_error_reports(
            union_all(map(to_report_entries, assessments_with_rejects)),
            output / "error-reports",
        )
