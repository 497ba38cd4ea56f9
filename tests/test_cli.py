import json
import os

import pytest
from mendline.accounting.ledger import RunLedger
from mendline.cli import main
from mendline.sinks.versions import VersionedTable
from mendline.sources.tables import Tables
from tests.builders import (
    NOW,
    RECORD_TYPES,
    asset,
    make_contract,
    read_csv_rows,
    execution,
    read_folder_files,
    job,
    make_log_line,
    order,
    write_tables,
)
from tests.comparison import assert_same_rows

RUN_TIME_ARGS = ("--run-time", "2024-10-31T00:30+01:00")


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments):
        exit_code = main(list(map(str, arguments)), spark)
        return exit_code, json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize(
    "arguments",
    [
        "publish no_such_rule --tables t --output o",
        "publish --tables t --output o",
        "publish contact_email_updater --output o",
        "archive --templates OTHER --tables t --output o --target a",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_failing_rule_sets_exit_code_without_blocking_plugin_rule(
    run, awkward, tmp_path
):
    rules = "asset_activation_date_updater", "undated_ceased_assets"
    plugin_args = "--plugin", "mendline.reconciliation.example_rules"
    exit_code, report = run(
        "publish",
        *rules,
        *plugin_args,
        "--strict",
        "--tables",
        awkward,
        "--output",
        tmp_path,
    )
    assert exit_code == 1 and [rule["status"] for rule in report] == [
        "Failed",
        "Completed",
    ]


def test_continued_run_skips_already_applied_corrections(run, sample, tmp_path):
    path_args = (
        "--tables",
        sample,
        "--output",
        tmp_path,
        "--ledger",
        tmp_path / "ledger",
    )
    command = (
        "reconcile",
        "contract_termination_reason_updater",
        "--continue",
        *path_args,
    )
    assert [
        (exit_code, runs[0]["status"])
        for exit_code, runs in (run(*command, *RUN_TIME_ARGS), run(*command))
    ] == [
        (0, "COMPLETED"),
        (0, "SKIPPED"),
    ]


def test_manually_edited_patch_is_applied_and_shown_in_audit_diff(run, tmp_path):
    rows = {
        "crm_asset": [asset("a"), asset("b")],
        "crm_contract": [make_contract()],
        "crm_record_type": RECORD_TYPES,
    }
    rule = "asset_activation_date_updater"
    path_args = (
        "--tables",
        write_tables(tmp_path / "extracts", **rows),
        "--output",
        tmp_path,
    )
    run("publish", rule, *path_args, *RUN_TIME_ARGS)
    (tmp_path / f"patch/{rule}/part-00000.csv").write_bytes(
        b"assetid,date_to_update\r\na,2024-01-01\r\ntypo,\r\n"
    )

    assert run("apply", rule, *path_args) == (1, {rule: {"changed": 1, "refused": 1}})
    run("publish", rule, *path_args, "--continue", "--run-time", "2024-11-01")
    assert run("audit-diff", "2024-10-30", "2024-11-01", "--output", tmp_path) == (
        0,
        {"FIXED": 1, "STILL_OPEN": 1},
    )


def test_close_runs_uses_recorded_execution_instead_of_latest(spark, run, tmp_path):
    rule = "asset_activation_date_updater"
    loads = [
        execution("own", 1, rule=rule),
        execution("newest", 99, rule=rule, last_updated_at=NOW),
    ]
    rows = {
        "crm_asset": [asset("a")],
        "crm_contract": [make_contract()],
        "crm_record_type": RECORD_TYPES,
    }
    ledger_args = "--ledger", tmp_path / "ledger"
    path_args = (
        "--tables",
        write_tables(tmp_path / "extracts", load_execution=loads, **rows),
        "--output",
        tmp_path,
    )

    _, [open_run] = run("dispatch", rule, *path_args, *ledger_args)
    run("record-load", open_run["id"], "own", *ledger_args)
    run("close-runs", *path_args, *ledger_args)

    closed_runs = RunLedger(spark, tmp_path / "ledger").read()
    assert_same_rows(
        closed_runs.select("status", "execution_id", "passed_records"),
        [("COMPLETED", "own", 1)],
    )
    with pytest.raises(ValueError, match="no open run"):
        run("record-load", open_run["id"], "newest", *ledger_args)


def test_undo_restores_original_table(spark, run, awkward, tmp_path):
    rules = "asset_activation_date_updater", "asset_product_termination_updater"
    common_args = (
        "--tables",
        awkward,
        "--output",
        tmp_path,
        "--ledger",
        tmp_path / "ledger",
        "--continue",
    )
    _, reconcile_runs = run("reconcile", *rules, *common_args, *RUN_TIME_ARGS)
    exit_code, undo_runs = run(
        "undo", *rules, *common_args, "--applied-at", NOW.isoformat()
    )

    changed, restored = (
        sorted(result["changed_records"] for result in runs)
        for runs in (reconcile_runs, undo_runs)
    )
    assert exit_code == 0 and changed == restored and all(changed)
    assets = VersionedTable(spark, tmp_path / "tables/crm_asset").read()
    assert_same_rows(assets, Tables.in_folder(spark, awkward)["crm_asset"].distinct())


def test_codes_fallback_and_limit_options_are_passed_to_rules(run, tmp_path):
    extracts = write_tables(
        tmp_path / "extracts",
        crm_asset=[asset("a", status="LIVE")],
        crm_contract=[
            make_contract(status="LIVE", startdate=None),
            make_contract("c2", "CESSATO"),
            make_contract("c3", "CESSATO"),
        ],
        crm_order=[order("o2", tv="c2"), order("o3", tv="c3")],
        crm_record_type=RECORD_TYPES,
    )
    date_rule = "asset_activation_date_updater"
    reason_rule = "contract_termination_reason_updater"
    options = (
        "--codes",
        tmp_path / "codes.json",
        "--fallback-to-created",
        "--reason-limit",
        1,
    )
    command = (
        "publish",
        date_rule,
        reason_rule,
        *options,
        "--tables",
        extracts,
        "--output",
        tmp_path,
    )

    (tmp_path / "codes.json").write_text('{"active": "LIVE", "service_types": ["TV"]}')
    run(*command)
    assert read_csv_rows(tmp_path / "patch" / date_rule) == [
        {"assetid": "a", "date_to_update": "2024-03-01"}
    ]
    assert [row["id"] for row in read_csv_rows(tmp_path / "patch" / reason_rule)] == [
        "c2"
    ]

    for invalid_config in ('{"service_types": "TV"}', '{"activ": "LIVE"}'):
        (tmp_path / "codes.json").write_text(invalid_config)
        with pytest.raises(ValueError, match="is no code"):
            run(*command)


def test_error_reports_reads_one_folder_per_execution(run, tmp_path):
    for id, content in {"e1": make_log_line(({"Id": "a"}, [{}])), "e2": ""}.items():
        (tmp_path / "logs" / id).mkdir(parents=True)
        (tmp_path / "logs" / id / "a.jsonl").write_text(content)
    assert run("error-reports", "--files", tmp_path / "logs", "--output", tmp_path) == (
        0,
        {"reports": 2},
    )
    assert read_folder_files(tmp_path / "reports") == {
        "failed_records_e1.csv": b"Id\r\na\r\n",
        "failed_records_e2.csv": b"",
    }


def test_archive_reports_each_template_and_fails_if_a_document_is_missing(
    run, sample, tmp_path
):
    path_args = (
        "--tables",
        sample,
        "--output",
        tmp_path / "state",
        "--target",
        tmp_path / "archive",
    )
    options = (
        "--templates",
        "SOAS",
        "--transfer-limit",
        3,
        "--source-prefix",
        "elsewhere/",
    )
    exit_code, [report] = run("archive", *options, *path_args, *RUN_TIME_ARGS)
    assert (exit_code, report["requested"], report["failed"]) == (1, 3, 3)
    assert sorted(read_folder_files(report["folder"])) == ["STARTDMS", "index.csv"]


def test_plan_rejects_unused_run_time_option(run, sample, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run(
            "plan",
            "account_roots",
            "--tables",
            sample,
            "--output",
            tmp_path / "plan",
            *RUN_TIME_ARGS,
        )


def test_rollback_restores_logged_values_idempotently_and_reports_conflicts(
    spark, run, tmp_path
):
    contacts = [
        {"id": "corrected", "email": "new"},
        {"id": "edited", "email": "by hand"},
        {"id": "other", "email": ""},
    ]
    keys_sql = "SELECT 'crm_contact' AS table_name, explode(array('corrected', 'edited', 'deleted')) AS record_id"
    values_sql = "'email' AS column_name, string(NULL) AS old_value, 'new' AS new_value"
    spark.sql(f"{keys_sql}, {values_sql}").write.parquet(str(tmp_path / "log"))
    path_args = (
        "--tables",
        write_tables(tmp_path / "in", crm_contact=contacts),
        "--output",
        tmp_path / "out",
    )
    for _ in range(2):
        result = run(
            "roll-back",
            "--change-log",
            tmp_path / "log",
            *path_args,
            "--continue",
            *RUN_TIME_ARGS,
        )
        assert result == (1, {"RESTORED": 1, "CONFLICT": 2})

    restored = VersionedTable(spark, tmp_path / "out/tables/crm_contact")
    assert_same_rows(
        restored.read(), [("corrected", None), ("edited", "by hand"), ("other", "")]
    )
    assert restored.newest().number == 1
    conflicts = VersionedTable(spark, tmp_path / "out/rejects/rollback").read()
    assert_same_rows(
        conflicts.select("record_id", "found_value"),
        [("edited", "by hand"), ("deleted", None)],
    )
