"""Apply patches to the CRM tables. Inputs are never modified; corrected tables are written as new versions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_json, when, xxhash64

from mendline.operators.frames import create_local_df
from mendline.operators.patch import (
    REJECTED_OUTCOMES,
    UNTOUCHED,
    apply_assessment,
    assess_patch,
    refused_rows,
)
from mendline.reconciliation.publishing import OutputFolder
from mendline.reconciliation.rules import Rule
from mendline.reconciliation.settings import RunSettings
from mendline.session import run_concurrently
from mendline.sinks.csv_folder import read_csv
from mendline.sources.schemas import TABLES_WITH_DUPLICATES
from mendline.sources.tables import Tables


@dataclass(frozen=True)
class PatchAssessment:
    """Per-record outcomes of a rule's patch (see :func:`assess_patch`), with its rejected rows and total counts."""

    rule: Rule
    records: DataFrame
    rejects: DataFrame
    records_found: int
    records_changed: int
    patch_rows: int
    refused_rows: int

    def annotate(self, table: DataFrame) -> DataFrame:
        """Add each record's ``outcome`` and number of ``patch_rows`` to the patched table."""
        joined_df = table.join(
            self.records.select("id", "outcome", "patch_rows"), "id", "left"
        )
        return joined_df.fillna({"outcome": UNTOUCHED, "patch_rows": 0})


def require_targets(rules: Sequence[Rule]) -> None:
    for rule in rules:
        if rule.target is None:
            raise ValueError(f"Rule {rule.name} names no table to patch")


def assess(
    rule: Rule, patch_df: DataFrame, tables: Tables, output: OutputFolder, tag: str
) -> PatchAssessment:
    """Assess a patch and persist the result and rejected rows. Materialize ``patch_df``, as it is read repeatedly."""
    require_targets([rule])
    target = rule.target
    assessment_store = output.assessment(rule)
    rejects_store = output.rejects(rule)
    version = assessment_store.write_once(
        tag,
        lambda: assess_patch(
            tables[target.table], patch_df, rule.key, target.mapping, target.write_nulls
        ),
        changed=count_if("changed"),
        patch_rows=F.sum("patch_rows"),
        refused=F.sum(when(col("outcome").isin(*REJECTED_OUTCOMES), col("patch_rows"))),
    )
    records_df = assessment_store.read(version)
    totals = version.measured
    candidates_df = records_df if totals["refused"] else records_df.filter(lit(False))
    rejects_df = rejects_store.read(
        rejects_store.write_once(
            tag, lambda: refused_rows(patch_df, rule.key, candidates_df)
        )
    )
    return PatchAssessment(
        rule,
        records_df,
        rejects_df,
        totals["rows"],
        totals["changed"],
        totals["patch_rows"] or 0,
        totals["refused"] or 0,
    )


def write_patched_tables(
    assessments: Sequence[PatchAssessment],
    tables: Tables,
    output: OutputFolder,
    tag: str,
) -> Tables:
    """Write one new, deduplicated version of each patched table and return the corrected tables."""

    def write_table(name: str) -> DataFrame:
        stored_df = tables.as_stored(name)
        deduped_df = (
            stored_df.distinct() if name in TABLES_WITH_DUPLICATES else stored_df
        )
        patches = {
            a.rule.name: a.records for a in assessments if a.rule.target.table == name
        }
        store = output.table(name)
        version_tag = " ".join([tag, *sorted(patches)])
        return store.read(
            store.write_once(
                version_tag,
                lambda: reduce(apply_assessment, patches.values(), deduped_df),
            )
        )

    table_names = sorted({a.rule.target.table for a in assessments})
    patched_dfs = run_concurrently(
        tables.spark, [partial(write_table, name) for name in table_names]
    )
    return tables.replacing(**dict(zip(table_names, patched_dfs)))


def find_and_assess(
    rule: Rule, tables: Tables, output: OutputFolder, settings: RunSettings, tag: str
) -> PatchAssessment:
    """Persist a rule's findings and assess them as a patch, without publishing CSV files."""
    store = output.findings(rule)
    findings_df = store.read(store.write_once(tag, lambda: rule.find(tables, settings)))
    return assess(rule, rule.patch(findings_df), tables, output, tag)


def assess_patch_file(
    rule: Rule, tables: Tables, output: OutputFolder, tag: str
) -> PatchAssessment:
    """Assess the current contents of a rule's published CSV patch. Empty non-key fields are treated as null."""
    schema = rule.patch(output.findings(rule).read()).schema.toDDL()
    patch_df = read_csv(tables.spark, output.patch(rule), schema).fillna({rule.key: ""})
    return assess(rule, patch_df, tables, output, tag)


def correct_until_stable(
    rules: Sequence[Rule], tables: Tables, output: OutputFolder, settings: RunSettings
) -> DataFrame:
    """Find and apply corrections until a pass changes nothing, and return the counts per pass and rule.

    On convergence, the latest table versions in ``output`` are final and the latest findings are those that
    can't be fixed automatically. The number of passes is unbounded, but cycles are detected: if rules undo
    each other, the job fails once the tables return to an earlier state.
    """
    require_targets(rules)
    history, seen_checksums = [], {}
    for pass_num in count(1):
        tag = f"{settings.tag} pass {pass_num}"
        tasks = [
            partial(find_and_assess, rule, tables, output, settings, tag)
            for rule in rules
        ]
        assessments = run_concurrently(tables.spark, tasks)
        history += [
            {
                "round_no": pass_num,
                "automation_name": a.rule.name,
                "records_found": a.records_found,
                "records_changed": a.records_changed,
            }
            for a in assessments
        ]
        with_changes = [a for a in assessments if a.records_changed]
        tables = write_patched_tables(
            assessments if pass_num == 1 else with_changes, tables, output, tag
        )
        if not with_changes:
            schema = "round_no int, automation_name string, records_found bigint, records_changed bigint"
            return create_local_df(tables.spark, history, schema)
        # Skip cycle detection on the first pass: most runs converge after it and avoid the checksum scan.
        if (
            pass_num > 1
            and (
                first_seen := seen_checksums.setdefault(
                    _compute_table_checksums(tables, rules), pass_num
                )
            )
            < pass_num
        ):
            rule_names = ", ".join(a.rule.name for a in with_changes)
            raise RuntimeError(
                f"Pass {pass_num} ({rule_names}) left the tables as pass {first_seen} did; rules undo each other"
            )


def _compute_table_checksums(tables: Tables, rules: Sequence[Rule]) -> tuple:
    """Return a checksum of each patched table that is independent of row order."""
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
    return tuple(
        tables.as_stored(name).agg(checksum).first()[0]
        for name in sorted({r.target.table for r in rules})
    )
