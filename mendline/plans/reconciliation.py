"""Plans that find, publish and apply corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from mendline.accounting.error_logs import ParsedErrorLogs
from mendline.accounting.ledger import RunLedger
from mendline.functions.csv_text import cell
from mendline.operators.patch import UNTOUCHED
from mendline.plans.defaults import SETTINGS, bucket
from mendline.reconciliation import (
    contact_email,
    example_rules,
    follow_up,
    termination,
    termination_reason,
)
from mendline.reconciliation.changes import change_log
from mendline.reconciliation.contracts import get_latest_orders
from mendline.reconciliation.full_run import reconcile
from mendline.reconciliation.patching import (
    PatchAssessment,
    assess_patch_file,
    correct_until_stable,
    find_and_assess,
    write_patched_tables,
)
from mendline.reconciliation.publishing import OutputFolder, dispatch, run_rule
from mendline.reconciliation.rules import (
    ACTIVATION_DATE,
    ASSET_TERMINATION,
    BUILT_IN_RULES,
    CONTACT_EMAIL,
    TERMINATION_REASON,
    Rule,
)
from mendline.scratch import new_scratch_folder
from mendline.session import run_concurrently
from mendline.sinks.csv_folder import read_csv_records, write_csv
from mendline.sources.tables import Tables


def _create_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, OutputFolder]:
    return Tables.in_folder(spark, data_dir), OutputFolder(
        spark, new_scratch_folder(spark, "reconciliation")
    )


def _publish_findings(rule: Rule, tables: Tables, output: OutputFolder) -> DataFrame:
    result = run_rule(rule, tables, output, SETTINGS)
    if result.error:
        raise RuntimeError(f"Rule {rule.name} failed: {result.error}")
    return output.findings(rule).read()


def _apply_assessment(
    assessment: PatchAssessment, tables: Tables, output: OutputFolder
) -> DataFrame:
    patched_df = write_patched_tables([assessment], tables, output, SETTINGS.tag)[
        assessment.rule.target.table
    ]
    return assessment.annotate(patched_df).withColumn(
        "patched", col("outcome") != UNTOUCHED
    )


def _run_correction(rule: Rule, tables: Tables, output: OutputFolder) -> DataFrame:
    return _apply_assessment(
        find_and_assess(rule, tables, output, SETTINGS, SETTINGS.tag), tables, output
    )


def asset_activation_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish proposed activation dates for undated active assets, and return the audit rows."""
    return _publish_findings(ACTIVATION_DATE, *_create_workspace(spark, data_dir))


def asset_termination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish disconnections for assets that are still active after their contract has ceased."""
    return _publish_findings(ASSET_TERMINATION, *_create_workspace(spark, data_dir))


def contact_email_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish e-billing addresses for contacts that have no email."""
    return _publish_findings(CONTACT_EMAIL, *_create_workspace(spark, data_dir))


def termination_reason_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default termination reason for contracts that were closed without one."""
    return _publish_findings(TERMINATION_REASON, *_create_workspace(spark, data_dir))


def activation_date_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the activation date patch for the loader without publishing it."""
    return ACTIVATION_DATE.patch(
        ACTIVATION_DATE.find(Tables.in_folder(spark, data_dir), SETTINGS)
    )


def rule_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and publish the built-in rules, and return their new ledger rows."""
    tables, output = _create_workspace(spark, data_dir)
    ledger = RunLedger(spark, output / "ledger", tables["run_ledger"])
    new_runs_df = dispatch(BUILT_IN_RULES, tables, output, ledger, SETTINGS)
    return new_runs_df.drop("passed_records", "failed_records", "execution_id")


def plugin_rule_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch the example plugin rules like built-in rules, and return the status of each."""
    tables, output = _create_workspace(spark, data_dir)
    new_runs_df = dispatch(
        example_rules.RULES,
        tables,
        output,
        RunLedger(spark, output / "ledger"),
        SETTINGS,
    )
    published_rule_names = [
        rule.name for rule in example_rules.RULES if output.patch(rule).exists()
    ]
    is_published = col("automation_name").isin(published_rule_names)
    return new_runs_df.select(
        "automation_name",
        "status",
        "total_records",
        "stack_trace",
        is_published.alias("published"),
    )


def reconciliation_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the built-in rules end to end: detect issues, patch the tables and close the ledger rows."""
    tables, output = _create_workspace(spark, data_dir)
    ledger = RunLedger(spark, output / "ledger", tables["run_ledger"])
    return reconcile(BUILT_IN_RULES, tables, output, ledger, SETTINGS).select(
        "automation_name",
        "status",
        "total_records",
        "passed_records",
        "failed_records",
        "changed_records",
    )


def reconcile_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat detection and correction until nothing changes, and return the counts for each pass."""
    return correct_until_stable(
        BUILT_IN_RULES, *_create_workspace(spark, data_dir), SETTINGS
    )


def apply_activation_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the asset table with the proposed activation dates, and return each asset's outcome."""
    assets_df = _run_correction(ACTIVATION_DATE, *_create_workspace(spark, data_dir))
    return assets_df.select("id", "vlocity_cmt__activationdate__c", "outcome")


def apply_termination_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the asset table with the disconnections applied; a null date keeps the stored value."""
    assets_df = _run_correction(ASSET_TERMINATION, *_create_workspace(spark, data_dir))
    return assets_df.select("id", *ASSET_TERMINATION.target.mapping.values(), "patched")


def apply_email_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contact table with the proposed emails, rejecting conflicting proposals."""
    return _run_correction(CONTACT_EMAIL, *_create_workspace(spark, data_dir)).select(
        "id", "email", "outcome", "patch_rows"
    )


def apply_reason_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contract table with the default termination reasons read from the published patch file."""
    tables, output = _create_workspace(spark, data_dir)
    _publish_findings(TERMINATION_REASON, tables, output)
    contracts_df = _apply_assessment(
        assess_patch_file(TERMINATION_REASON, tables, output, SETTINGS.tag),
        tables,
        output,
    )
    return contracts_df.select("id", "status", "causale_cessazione__c", "patched")


def correction_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field that the built-in rules' patches would change."""
    rule_args = *_create_workspace(spark, data_dir), SETTINGS, SETTINGS.tag
    return change_log(
        run_concurrently(
            spark,
            [partial(find_and_assess, rule, *rule_args) for rule in BUILT_IN_RULES],
        )
    )


def patch_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts' billing details in the loader's CSV format, and read each record back."""
    folder = new_scratch_folder(spark, "billing-details")
    accounts_df = Tables.in_folder(spark, data_dir)["crm_account"]
    write_csv(accounts_df.drop("vlocity_cmt__personcontactid__c"), folder)
    record = col("csv_record")
    return read_csv_records(spark, folder).select(
        cell(record, 0).alias("id"),
        record,
        nullif(cell(record, 3), lit("")).alias("billing_email"),
    )


def ceased_contract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ceased contracts that still have active assets, with their latest orders."""
    return termination.summarize_ceased_contracts(
        Tables.in_folder(spark, data_dir), SETTINGS
    )


def unpatched_live_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active assets of ceased contracts that the patch does not disconnect, with the reason."""
    return termination.get_assets_left_active(
        Tables.in_folder(spark, data_dir), SETTINGS
    )


def latest_lifecycle_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest closure or reconnection order for each contract."""
    return get_latest_orders(
        Tables.in_folder(spark, data_dir)["crm_order"], SETTINGS
    ).select(
        "contract_id",
        "order_id",
        "order_type",
        "order_status",
        "og_action__c",
        "offertype__c",
        "created_at",
    )


def termination_reason_batch(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return a deterministic batch of default termination reasons, capped by ``limit``."""
    patch_df = termination_reason.build_reason_patch(
        Tables.in_folder(spark, data_dir), SETTINGS, limit
    )
    return patch_df.select(
        "id", "causale_cessazione__c", "ordine_id", "ordine_created_at"
    )


def termination_reason_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts with no termination reason that are ineligible for the default, with the cause."""
    return termination_reason.get_blocked_contracts(
        Tables.in_folder(spark, data_dir), SETTINGS
    )


def contact_email_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source contract and account for each proposed email."""
    return contact_email.get_email_evidence(Tables.in_folder(spark, data_dir), SETTINGS)


def customer_correction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the findings of all built-in rules by customer."""
    return follow_up.summarize_findings_by_customer(
        Tables.in_folder(spark, data_dir), SETTINGS
    )


def audit_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of each rule's records for manual review before loading."""
    return follow_up.sample_findings(
        BUILT_IN_RULES, Tables.in_folder(spark, data_dir), SETTINGS, seed=seed
    )


def retry_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish patches for previously rejected records that still need correcting."""
    tables, output = _create_workspace(spark, data_dir)
    rejected_df = ParsedErrorLogs.parse(
        bucket(spark, data_dir, "errors").lines()
    ).refusals(tables["load_execution"])
    return follow_up.publish_retries(
        BUILT_IN_RULES, rejected_df, tables, output, SETTINGS
    )
