import json
from datetime import timedelta

import pytest

from mendline.location import Location
from mendline.plans.storage import snapshot_export_job
from mendline.snapshots.export import export_snapshot, read_export
from mendline.sources.objects import Bucket
from mendline.sources.schemas import SCHEMAS
from tests.builders import (
    NOW,
    asset,
    make_df,
    job,
    make_tables,
    stopping,
    read_table_rows,
    make_upload,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def tables(spark):
    return make_tables(
        spark, crm_asset=[asset("a"), asset("a")], doc_job=[job(1, "in", "")]
    )


@pytest.fixture
def export(spark, tables, tmp_path):
    def run_export(arn, table_names, run_time=NOW, created="2024-10-30T00:00:00Z"):
        entries = [
            dict(zip(("table_schema", "table_name"), name.split(".", 1)))
            for name in table_names
        ]
        snapshot = dict(
            DBInstanceIdentifier="db",
            DBSnapshotArn=arn,
            SnapshotCreateTime=created,
            tables=entries,
        )
        bucket = Bucket(
            make_df(
                spark,
                "stored_object",
                [make_upload(1, "s", json.dumps(snapshot), "snapshots")],
            ),
            "snapshots",
        )
        return export_snapshot(
            bucket.uploads(), tables, "db", ["crm", "doc"], tmp_path, run_time
        ).collect()

    return run_export


def test_exports_every_listed_sample_table_in_full(spark, sample):
    expected = []
    for name in SCHEMAS:
        if name.startswith(("crm_", "doc_")):
            rows = read_table_rows(sample, name)
            null_count = sum(value is None for row in rows for value in row.values())
            qualified_name = f"postgres.{name.replace('_', '.', 1)}"
            expected.append(
                (
                    qualified_name,
                    "export-snapshot-20241030233000",
                    len(rows),
                    null_count,
                )
            )
    assert_same_rows(snapshot_export_job(spark, sample).drop("snapshot_arn"), expected)


def test_export_round_trips_and_skips_invalid_table_names(
    spark, tables, export, tmp_path
):
    export(
        "s1",
        [
            "crm.asset",
            "crm.asset",
            "doc.job",
            "crm.absent",
            "crm.x/../asset",
            "CRM.order",
            "run.ledger",
        ],
    )
    exported_tables = read_export(spark, tmp_path)
    assert list(exported_tables) == ["postgres.crm.asset", "postgres.doc.job"]
    for exported_df, name in zip(exported_tables.values(), ["crm_asset", "doc_job"]):
        assert exported_df.dtypes == tables[name].dtypes
        assert_same_rows(exported_df, tables[name])


def test_previous_export_stays_readable_until_next_export_completes(
    spark, export, tmp_path
):
    next_day = NOW + timedelta(days=1)
    (tmp_path / "unrelated.txt").write_text("kept")
    export("s1", ["crm.asset"])
    assert export("unfinished", ["doc.job"], next_day, created=None) == []
    with stopping(Location, "write_json", at_call=2):
        export("s2", ["doc.job"], next_day)
    assert list(read_export(spark, tmp_path)) == ["postgres.crm.asset"]

    [resumed_export] = export("taken since", ["crm.order"], next_day)
    assert (resumed_export.snapshot_arn, resumed_export.row_count) == ("s2", 1)
    assert {name: df.count() for name, df in read_export(spark, tmp_path).items()} == {
        "postgres.doc.job": 1
    }
    assert (tmp_path / "unrelated.txt").read_text() == "kept"
