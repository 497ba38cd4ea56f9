"""Tests for patch publishing, run ledger entries, patch application and restart recovery."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr, length, lit

from mendline.accounting.ledger import RunLedger
from mendline.operators.frames import create_local_df
from mendline.plans import reconciliation as plans
from mendline.reconciliation import full_run, patching
from mendline.reconciliation.changes import build_undo_rule
from mendline.reconciliation.follow_up import publish_retries
from mendline.reconciliation.patching import correct_until_stable
from mendline.reconciliation.publishing import OutputFolder, dispatch, run_rule
from mendline.reconciliation.rules import (
    ACTIVATION_DATE,
    CONTACT_EMAIL,
    TERMINATION_REASON,
    PatchTarget,
    Rule,
)
from mendline.reconciliation.settings import RunSettings
from tests.builders import (
    NOW,
    asset,
    make_billing_account,
    make_contract,
    read_csv_rows,
    customer,
    read_folder_files,
    make_df,
    make_tables,
    run,
    stopping,
)
from tests.comparison import assert_same_rows, connect_duckdb

SETTINGS = RunSettings(NOW)


@pytest.fixture
def tables(spark):
    """Build tables with an undated asset, a contact with two conflicting emails, and a contact with one email."""
    return make_tables(
        spark,
        crm_contract=[
            make_contract(f"c{n}", billing_id__c=f"bill{n}") for n in (1, 2, 3)
        ],
        crm_asset=[asset("a"), asset("a")],
        crm_account=[
            make_billing_account("bill1", "one@x.example"),
            make_billing_account("bill2", "two@x.example"),
            make_billing_account("bill3", ' "three",\n@x.example', "other customer"),
            customer(),
            customer("other customer", "other person"),
        ],
        crm_contact=[{"id": "person"}, {"id": "other person"}],
    )


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path)


def test_rerun_overwrites_patch_and_only_same_day_audit(spark, tables, output):
    yesterday_settings = RunSettings(NOW - timedelta(days=1))
    first_run = run_rule(ACTIVATION_DATE, tables, output, yesterday_settings)
    assert (first_run.status, first_run.total_records) == ("Completed", 1)
    assert read_csv_rows(output.patch(ACTIVATION_DATE)) == [
        {"assetid": "a", "date_to_update": "2024-03-01"}
    ]

    run_rule(ACTIVATION_DATE, tables, output, SETTINGS)
    rerun = run_rule(ACTIVATION_DATE, make_tables(spark), output, SETTINGS)
    assert rerun.total_records == 0 and read_csv_rows(rerun.audit_path) == []
    assert (
        read_folder_files(output.patch(ACTIVATION_DATE))["part-00000.csv"]
        == b"assetid,date_to_update\r\n"
    )
    assert [
        (row["assetid"], row["update_time"])
        for row in read_csv_rows(first_run.audit_path)
    ] == [("a", "2024-10-29 23:30")]


def test_failing_rule_reports_error_and_preserves_existing_files(tables, output):
    run_rule(CONTACT_EMAIL, tables, output, SETTINGS)
    files_before = read_folder_files(output / "patch"), read_folder_files(
        output / "audit"
    )
    failing_rule = replace(
        CONTACT_EMAIL,
        find=lambda tables, _: tables["crm_contact"].select(col("id").cast("int")),
    )
    result = run_rule(failing_rule, tables, output, SETTINGS)
    assert result.status == "Failed" and "CAST_INVALID_INPUT" in result.error
    assert (
        read_folder_files(output / "patch"),
        read_folder_files(output / "audit"),
    ) == files_before


def test_dispatch_idempotently_appends_one_ledger_row_per_rule(spark, tables, output):
    history_df = make_df(
        spark,
        "run_ledger",
        [run(1, rule=CONTACT_EMAIL.name, start_date=NOW), run(2, "COMPLETED")],
    )
    ledger = RunLedger(spark, output / "ledger", history_df)
    rules = [
        Rule("broken", lambda tables, settings: 1 / 0),
        CONTACT_EMAIL,
        TERMINATION_REASON,
    ]
    dispatch(rules, tables, output, ledger, SETTINGS)
    new_runs_df = dispatch(rules, tables, output, ledger, SETTINGS)

    assert_same_rows(
        new_runs_df.select(
            "automation_name",
            "status",
            "end_date",
            "total_records",
            "s3_file_name",
            "stack_trace",
        ),
        [
            ("broken", "Failed", None, None, None, "division by zero"),
            (
                CONTACT_EMAIL.name,
                "STARTED",
                None,
                3,
                output.audit(CONTACT_EMAIL, NOW).uri,
                None,
            ),
            (TERMINATION_REASON.name, "SKIPPED", NOW, 0, None, "NO RECORDS TO UPDATE"),
        ],
    )
    assert_same_rows(ledger.read(), history_df.unionByName(new_runs_df))
    assert ledger.read().select("id").distinct().count() == 5


def test_run_restarted_after_each_stage_matches_uninterrupted_run(
    spark, tables, output
):
    rules, ledger = [ACTIVATION_DATE, CONTACT_EMAIL, TERMINATION_REASON], RunLedger(
        spark, output / "ledger"
    )
    with stopping(RunLedger, "open"):
        full_run.reconcile(rules, tables, output, ledger, SETTINGS)
    rules = [
        replace(rule, find=lambda *_: pytest.fail("evaluated again")) for rule in rules
    ]
    later_stages = [
        (full_run, "assess"),
        (full_run, "write_patched_tables"),
        (RunLedger, "close"),
    ]
    for stage in [*later_stages, (full_run, "write_failure_notices")]:
        with stopping(*stage):
            full_run.reconcile(rules, tables, output, ledger, SETTINGS)
    runs_df = full_run.reconcile(rules, tables, output, ledger, SETTINGS)

    assert_same_rows(
        runs_df.select(
            "automation_name",
            "status",
            "total_records",
            "passed_records",
            "failed_records",
            "changed_records",
        ),
        [
            (ACTIVATION_DATE.name, "COMPLETED", 1, 1, None, 1),
            (CONTACT_EMAIL.name, "PARTIAL_FAILURE", 3, 1, 2, 1),
            (TERMINATION_REASON.name, "SKIPPED", 0, None, None, 0),
        ],
    )
    assert ledger.read().count() == 3
    expected_assets_df = make_df(
        spark, "crm_asset", [asset("a", vlocity_cmt__activationdate__c="2024-03-01")]
    )
    assert_same_rows(output.table("crm_asset").read(), expected_assets_df)
    assert_same_rows(
        output.table("crm_contact").read(),
        [("person", None), ("other person", ' "three",\n@x.example')],
    )
    assert output.table("crm_contact").newest().number == 1
    assert_same_rows(
        read_csv_rows(output / "error-reports"),
        [(f"{name}@x.example", "person", "CONFLICT") for name in ("one", "two")],
    )
    [notice] = map(json.loads, read_folder_files(output / "notices").values())
    assert (notice["automation_name"], notice["status"]) == (
        CONTACT_EMAIL.name,
        "PARTIAL_FAILURE",
    )


def test_rule_without_target_is_rejected_before_any_write(
    spark, tables, output, tmp_path
):
    with pytest.raises(ValueError, match="no table to patch"):
        full_run.reconcile(
            [replace(CONTACT_EMAIL, target=None)],
            tables,
            output,
            RunLedger(spark, tmp_path),
            SETTINGS,
        )
    assert not read_folder_files(tmp_path)


def test_undo_restores_nulls_and_skips_records_modified_after_patch(
    spark, tables, output
):
    rules = [ACTIVATION_DATE, CONTACT_EMAIL]
    ledger = RunLedger(spark, output / "ledger")
    with pytest.raises(FileNotFoundError, match="no patch"):
        build_undo_rule(CONTACT_EMAIL, output, NOW)
    full_run.reconcile(rules, tables, output, ledger, SETTINGS)

    edited_contacts_df = make_df(
        spark, "crm_contact", [{"id": "other person", "email": "by hand"}]
    )
    patched_tables = tables.continued_from(output / "tables").replacing(
        crm_contact=edited_contacts_df
    )
    undo_rules = [build_undo_rule(rule, output, NOW) for rule in rules]
    runs_df = full_run.reconcile(
        undo_rules,
        patched_tables,
        output,
        ledger,
        RunSettings(NOW + timedelta(hours=1)),
    )

    assert_same_rows(
        runs_df.select("automation_name", "status", "changed_records"),
        [
            (f"undo_{ACTIVATION_DATE.name}", "COMPLETED", 1),
            (f"undo_{CONTACT_EMAIL.name}", "SKIPPED", 0),
        ],
    )
    assert_same_rows(output.table("crm_asset").read(), tables["crm_asset"].distinct())


def make_email_truncation_rule():
    """Build a rule that drops the first character of each long email, so it takes several passes to converge."""

    def find(tables, settings):
        long_emails_df = tables["crm_contact"].filter(length("email") > 1)
        return long_emails_df.select("id", expr("substr(email, 2)").alias("email"))

    return Rule("shorten", find, PatchTarget("crm_contact", {"email": "email"}))


def test_correction_passes_repeat_until_convergence(spark, output):
    tables = make_tables(spark, crm_contact=[{"id": "p", "email": "a" * 24 + "c"}])
    with stopping(patching, "write_patched_tables", at_call=3):
        correct_until_stable([make_email_truncation_rule()], tables, output, SETTINGS)
    passes = correct_until_stable(
        [make_email_truncation_rule()], tables, output, SETTINGS
    )
    assert_same_rows(
        passes,
        [
            *((pass_number, "shorten", 1, 1) for pass_number in range(1, 25)),
            (25, "shorten", 0, 0),
        ],
    )
    assert_same_rows(output.table("crm_contact").read(), [("p", "c")])


def test_rules_that_undo_each_other_fail_the_job(spark, output):
    def make_replace_rule(old, new):
        def find(tables, settings):
            return (
                tables["crm_contact"]
                .filter(col("email") == old)
                .withColumn("email", lit(new))
            )

        return Rule(
            f"{old}_to_{new}", find, PatchTarget("crm_contact", {"email": "email"})
        )

    tables = make_tables(spark, crm_contact=[{"id": "p", "email": "a"}])
    with pytest.raises(RuntimeError, match="undo each other"):
        correct_until_stable(
            [make_replace_rule("a", "b"), make_replace_rule("b", "a")],
            tables,
            output,
            SETTINGS,
        )


def test_patch_is_not_overwritten_when_audit_write_fails(spark, tables, output):
    run_rule(CONTACT_EMAIL, make_tables(spark), output, SETTINGS)
    files_before = read_folder_files(output.patch(CONTACT_EMAIL))
    next_day_settings = RunSettings(NOW + timedelta(days=1))
    (
        output.audit(CONTACT_EMAIL, next_day_settings.run_time)
        / "part-00000.csv/in the way"
    ).make_folder()
    assert run_rule(CONTACT_EMAIL, tables, output, next_day_settings).status == "Failed"
    assert read_folder_files(output.patch(CONTACT_EMAIL)) == files_before


def test_plugin_rules_start_skip_and_fail_like_built_in_rules(spark, awkward):
    undated_assets_sql = "FROM crm_asset WHERE status = 'CESSATO' AND vlocity_cmt__disconnectdate__c IS NULL"
    [(expected_count,)] = (
        connect_duckdb(awkward)
        .sql(f"SELECT count(DISTINCT id) {undated_assets_sql}")
        .fetchall()
    )
    runs_df = plans.plugin_rule_run(spark, awkward).withColumn(
        "stack_trace", col("stack_trace").contains("Malformed")
    )
    assert_same_rows(
        runs_df,
        [
            ("undated_ceased_assets", "STARTED", expected_count, None, True),
            ("contacts_without_id", "SKIPPED", 0, False, True),
            ("strict_start_dates", "Failed", None, True, False),
        ],
    )


def test_retry_patch_contains_current_values_of_records_rejected_for_same_rule(
    spark, tables, output
):
    rejected_records = [
        (CONTACT_EMAIL.name, "other person"),
        (CONTACT_EMAIL.name, "mended since"),
        ("another rule", "person"),
    ]
    rejections_df = create_local_df(
        spark,
        [
            {
                "automation_name": rule_name,
                "record_id": record_id,
                "execution_id": "e1",
                "last_updated_at": NOW,
            }
            for rule_name, record_id in rejected_records
        ],
        "automation_name string, record_id string, execution_id string, last_updated_at timestamp_ntz",
    )
    publish_retries([CONTACT_EMAIL], rejections_df, tables, output, SETTINGS)
    expected = [{"id": "other person", "email_to_update": ' "three",\n@x.example'}]
    assert read_csv_rows(output / f"retry/{CONTACT_EMAIL.name}") == expected
