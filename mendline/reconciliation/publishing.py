"""Run rules and publish their findings."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mendline.accounting.ledger import RuleResult, RunLedger, run_id
from mendline.location import Location, PathLike, resolve_location
from mendline.reconciliation.rules import Rule
from mendline.reconciliation.settings import RunSettings
from mendline.session import run_concurrently
from mendline.sinks.csv_folder import write_csv_in_order
from mendline.sinks.versions import VersionedTable
from mendline.sources.tables import Tables

logger = logging.getLogger(__name__)


class OutputFolder:
    """Directory layout of the reconciliation outputs."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.root = resolve_location(spark, path)

    def __truediv__(self, relative_path: str) -> Location:
        return self.root / relative_path

    def audit(self, rule: Rule, day: date) -> Location:
        return self / f"audit/{rule.name}/{day:%Y-%m-%d}"

    def patch(self, rule: Rule) -> Location:
        return self / f"patch/{rule.name}"

    def findings(self, rule: Rule) -> VersionedTable:
        """Return the rule's findings table, which preserves column types and distinguishes null from empty strings."""
        return VersionedTable(self.spark, self / f"findings/{rule.name}")

    def assessment(self, rule: Rule) -> VersionedTable:
        return VersionedTable(self.spark, self / f"assessments/{rule.name}")

    def rejects(self, rule: Rule) -> VersionedTable:
        return VersionedTable(self.spark, self / f"rejects/{rule.name}")

    def table(self, name: str) -> VersionedTable:
        """Return the corrected versions of a CRM table."""
        return VersionedTable(self.spark, self / f"tables/{name}")


def run_rule(
    rule: Rule,
    tables: Tables,
    output: OutputFolder,
    settings: RunSettings,
    resume: bool = False,
) -> RuleResult:
    """Evaluate a rule once, then overwrite its daily audit and its patch, in that order, from the same findings.

    A rule failure is returned in the result rather than raised, and leaves existing files unchanged. With
    ``resume``, findings already stored for this run time are published without re-evaluating the rule.
    """
    store, tag = output.findings(rule), settings.tag
    audit_location = output.audit(rule, settings.run_time)
    try:
        version = (resume and store.newest(tag)) or store.write(
            rule.find(tables, settings), tag
        )
        findings_df = store.read(version)
        write_csv_in_order(
            [
                (findings_df, audit_location),
                (rule.patch(findings_df), output.patch(rule)),
            ]
        )
    except Exception as error:
        logger.debug("Rule %s failed", rule.name, exc_info=True)
        result = RuleResult(rule.name, error=str(error).strip() or repr(error))
        logger.error("Rule %s failed: %s", rule.name, result.error)
        return result
    return RuleResult(
        rule.name, total_records=version.measured["rows"], audit_path=audit_location.uri
    )


def dispatch(
    rules: Sequence[Rule],
    tables: Tables,
    output: OutputFolder,
    ledger: RunLedger,
    settings: RunSettings,
) -> DataFrame:
    """Run and publish the rules concurrently, open a ledger row for each, and return those rows.

    A run is identified by its rule and run time. Runs already recorded in the ledger are skipped.
    """
    recorded_statuses = ledger.statuses(
        [rule.name for rule in rules], settings.run_time
    )
    pending_rules = [rule for rule in rules if rule.name not in recorded_statuses]
    if pending_rules:
        tasks = [
            partial(run_rule, rule, tables, output, settings, resume=True)
            for rule in pending_rules
        ]
        ledger.open(run_concurrently(tables.spark, tasks), settings.run_time)
    return ledger.runs([run_id(rule.name, settings.run_time) for rule in rules])
