"""Field-level change logs and rollback for patches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from mendline.operators.frames import union_all
from mendline.operators.patch import get_stored_values
from mendline.reconciliation.patching import PatchAssessment, require_targets
from mendline.reconciliation.publishing import OutputFolder
from mendline.reconciliation.rules import PatchTarget, Rule
from mendline.reconciliation.settings import RunSettings
from mendline.sources.tables import Tables


def change_log(assessments: Sequence[PatchAssessment]) -> DataFrame:
    """Return one row per field changed by the patches, with ``old_value`` and ``new_value`` cast to strings."""
    return union_all(map(_get_changed_values, assessments))


def _get_changed_values(assessment: PatchAssessment) -> DataFrame:
    def build_change_struct(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            col("old_values")[column].cast("string").alias("old_value"),
            col("new_values")[column].cast("string").alias("new_value"),
        )

    rule = assessment.rule
    values_df = assessment.records.filter("changed").select(
        lit(rule.name).alias("automation_name"),
        lit(rule.target.table).alias("table_name"),
        col("id").alias("record_id"),
        inline(array(*map(build_change_struct, rule.target.mapping.values()))),
    )
    return values_df.filter(~col("old_value").eqNullSafe(col("new_value")))


def build_undo_rule(rule: Rule, output: OutputFolder, applied_at: datetime) -> Rule:
    """Build the rule ``undo_<name>``, which restores the values overwritten by the rule's run at ``applied_at``.

    It runs like any other rule, so it is audited, recorded in the ledger and restartable. Records whose patched
    columns have since been modified are skipped.
    """
    require_targets([rule])
    table_name = rule.target.table
    columns = list(rule.target.mapping.values())
    assessment_table = output.assessment(rule)
    if (
        applied_version := assessment_table.newest(RunSettings(applied_at).tag)
    ) is None:
        raise FileNotFoundError(
            f"{output.root} holds no patch of {rule.name} that was applied at {applied_at}"
        )

    def get_previous_values(tables: Tables, settings: RunSettings) -> DataFrame:
        changes_df = assessment_table.read(applied_version).filter("changed")
        current_df = changes_df.join(
            get_stored_values(tables[table_name], changes_df, columns), "id"
        )
        return current_df.filter(col("stored").eqNullSafe(col("new_values"))).select(
            "id", "old_values.*"
        )

    target = PatchTarget(
        table_name, {column: column for column in columns}, write_nulls=True
    )
    return Rule(f"undo_{rule.name}", get_previous_values, target)
