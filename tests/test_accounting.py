"""Tests for error log parsing, error reports and run finalization, using synthetic logs with malformed lines."""

import hashlib
from datetime import datetime, timedelta

import pytest

from mendline.accounting.closing import finalize_completed_runs
from mendline.accounting.error_logs import ParsedErrorLogs
from mendline.accounting.error_reports import report_all_load_errors
from mendline.accounting.health import find_overdue_runs
from mendline.accounting.ledger import RunLedger
from mendline.accounting.message_groups import group_messages
from mendline.plans.statements import load_sql
from mendline.sinks.versions import VersionedTable
from mendline.sources.objects import Bucket, Folder
from mendline.sources.tables import Tables
from tests.builders import (
    csv_file,
    execution,
    read_folder_files,
    make_df,
    make_log_line,
    run,
    stopping,
    make_upload,
)
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb


def make_log_store(spark, *logs):
    rows = [
        make_upload(put_id, key, content, "errors")
        for put_id, (key, content) in enumerate(logs)
    ]
    return Bucket(make_df(spark, "stored_object", rows), "errors")


def parse_log(spark, content):
    return ParsedErrorLogs.parse(make_log_store(spark, ("e1/a.jsonl", content)).lines())


def make_rejection_log_line(*record_ids):
    return make_log_line(
        *(({"Id": id}, [{"code": "BUSY"}, {"code": "GONE"}]) for id in record_ids)
    )


def test_error_fields_override_record_fields_and_non_strings_stay_compact_json(spark):
    record = {"Id": "a", "message": "old", "n": 7, "gone": "x"}
    line = make_log_line(
        (
            record,
            [{"message": "busy", "gone": None, "id": {"z": [1, "è"], "a": True}}, {}],
        )
    )
    entries = parse_log(spark, line).entries()
    assert_same_rows(
        entries.select("fields"),
        [
            (
                [
                    ("Id", "a"),
                    ("gone", None),
                    ("id", '{"z":[1,"è"],"a":true}'),
                    ("message", "busy"),
                    ("n", "7"),
                ],
            ),
            ([("Id", "a"), ("gone", "x"), ("message", "old"), ("n", "7")],),
        ],
    )


def test_undecodable_bytes_reject_only_the_affected_line(spark):
    logs = parse_log(
        spark, b"\xff\xfe\n" + make_rejection_log_line("a").encode() + b"\r\n"
    )
    assert_same_rows(logs.failure_counts(), [("e1", 2, 1)])
    assert_same_rows(logs.rejects().select("reason"), [("BAD_LINE",)])


def test_report_files_have_per_execution_entries_and_headers(
    spark, awkward, tmp_path, many_tasks
):
    store = Bucket(Tables.in_folder(spark, awkward)["stored_object"], "errors")
    entries = connect_duckdb(awkward).sql(load_sql("flatten_load_errors")).fetchall()
    reports = report_all_load_errors(store, tmp_path).collect()

    assert sorted(read_folder_files(tmp_path / "reports")) == sorted(
        report.file_name for report in reports
    )
    for report in reports:
        expected = [
            {f["name"]: f["value"] for f in fields}
            for id, _, fields in entries
            if id == report.execution_id
        ]
        header, *records = csv_file(tmp_path / "reports" / report.file_name) or [[]]
        assert (
            header
            == report.header
            == sorted({name for fields in expected for name in fields})
        )
        assert_same_rows(
            records,
            [[fields.get(name) or "" for name in header] for fields in expected],
        )
    assert_matches_sql(
        VersionedTable(spark, tmp_path / "rejects").read(),
        load_sql("load_error_rejects"),
        awkward,
    )


def test_rerun_overwrites_report(spark, tmp_path):
    for id in ("first", "second"):
        report_all_load_errors(
            make_log_store(spark, ("e1/a.jsonl", make_rejection_log_line(id))), tmp_path
        )
    assert read_folder_files(tmp_path / "reports") == {
        "failed_records_e1.csv": b"Id,code\r\nsecond,BUSY\r\nsecond,GONE\r\n"
    }


def test_finalize_counts_distinct_records_across_logs_and_recovers_from_interruption(
    spark, tmp_path
):
    runs = [run(n, execution_id=f"e{n}", failed_records=99) for n in range(1, 7)]
    runs.append(run(7, "SKIPPED", execution_id="e7"))
    loads = [
        execution("e1"),
        execution("e2"),
        execution("e3", 1),
        execution("e4", status="Error"),
    ]
    executions = make_df(
        spark,
        "load_execution",
        [*loads, execution("e5", status="InProgress"), execution("e7")],
    )
    logs = make_log_store(
        spark,
        ("e2/a.jsonl", make_rejection_log_line("replaced")),
        ("e2/a.jsonl", make_rejection_log_line("a", "b")),
        ("e2/b.jsonl", make_rejection_log_line("b", "c")),
        *((f"{id}/a.jsonl", make_rejection_log_line("a")) for id in ("e3", "e5", "e7")),
    )
    history = make_df(spark, "run_ledger", runs)
    ledger = RunLedger(spark, tmp_path / "ledger", history)
    with stopping(RunLedger, "close"):
        finalize_completed_runs(ledger, executions, logs, tmp_path)
    assert_same_rows(ledger.read(), history)

    assert finalize_completed_runs(ledger, executions, logs, tmp_path) == 4
    assert ledger.table.versions.newest().measured["rows"] == 4
    assert finalize_completed_runs(ledger, executions, logs, tmp_path) == 0
    assert_same_rows(
        ledger.read().select("id", "status", "passed_records", "failed_records"),
        [
            (1, "COMPLETED", 10, 99),
            (2, "PARTIAL_FAILURE", 7, 3),
            (3, "FAILURE", 0, 1),
            (4, "PARTIAL_FAILURE", 10, 0),
            (5, "STARTED", None, 99),
            (6, "STARTED", None, 99),
            (7, "SKIPPED", None, None),
        ],
    )
    assert sorted(read_folder_files(tmp_path / "reports")) == [
        "failed_records_e2.csv",
        "failed_records_e3.csv",
    ]
    assert sorted(read_folder_files(tmp_path / "notices")) == [
        "run-2.json",
        "run-3.json",
        "run-4.json",
    ]


def test_counts_rejected_records_in_hidden_log_files(spark, tmp_path):
    (tmp_path / "logs/e1").mkdir(parents=True)
    (tmp_path / "logs/e1/_part.jsonl").write_text(make_rejection_log_line("a"))
    ledger = RunLedger(
        spark,
        tmp_path / "ledger",
        make_df(spark, "run_ledger", [run(1, execution_id="e1")]),
    )
    executions = make_df(spark, "load_execution", [execution("e1")])
    finalize_completed_runs(
        ledger, executions, Folder(spark, tmp_path / "logs"), tmp_path / "out"
    )
    assert_same_rows(
        ledger.read().select("status", "passed_records"), [("PARTIAL_FAILURE", 9)]
    )


def test_report_falls_back_to_hashed_path_when_file_name_is_too_long(spark, tmp_path):
    long_id = "e" * 300
    report_all_load_errors(
        make_log_store(
            spark,
            *(
                (f"{id}/a.jsonl", make_rejection_log_line("a"))
                for id in ("e1", long_id)
            ),
        ),
        tmp_path,
    )
    expected = [
        "failed_records_e1.csv",
        f"set-aside/{hashlib.sha256(long_id.encode()).hexdigest()}.csv",
    ]
    assert sorted(read_folder_files(tmp_path / "reports")) == expected


def test_overdue_runs_use_per_rule_regression_or_default_threshold(spark):
    now = datetime(2024, 10, 31)

    def make_run(id, minutes_ago, **overrides):
        return run(id, start_date=now - timedelta(minutes=minutes_ago), **overrides)

    minute_per_record = [
        make_run(id, id, status="COMPLETED", end_date=now, total_records=id)
        for id in (1, 2)
    ]
    fitted = [make_run(3, 29, total_records=10), make_run(4, 31, total_records=10)]
    unfitted = [
        make_run(5, 181),
        make_run(6, 181, rule="new", total_records=10),
        make_run(7, 179, rule="new"),
    ]
    overdue = find_overdue_runs(
        make_df(spark, "run_ledger", [*minute_per_record, *fitted, *unfitted]), now
    )
    assert_same_rows(
        overdue.select("run_id", "basis"),
        [(4, "FITTED"), (5, "DEFAULT"), (6, "DEFAULT")],
    )


@pytest.mark.parametrize("copies", [1, 5])
def test_groups_messages_by_template_regardless_of_duplicates(spark, copies):
    names = ["anna", "bruno", "carla", "dario", "elsa"]
    messages_by_template = {
        "profile <*> may not edit": [f"profile {name} may not edit" for name in names],
        "record <*> is locked": [
            "record a01X is locked",
            "record b77 is locked\n  at line 3\n  at line 9",
        ],
        "record <*> is deleted": ["record a01X is deleted"],
        "bad value <*>": [
            'bad value "two words"',
            "bad value «è»",
            "bad value a.b@x.example",
        ],
        "checks failed:\nemail is missing": ["checks failed:\n  email is missing"],
        "checks failed:\ndate lies ahead": ["checks failed:\n  date lies ahead"],
        "": [None, ""],
    }
    errors = [
        {"message": message}
        for messages in messages_by_template.values()
        for message in messages
    ] * copies
    entries = parse_log(spark, make_log_line(({"Id": "a"}, errors))).entries()
    groups = group_messages(entries).select("template", "error_entries")
    assert_same_rows(
        groups,
        [
            (template, len(messages) * copies)
            for template, messages in messages_by_template.items()
        ],
    )
