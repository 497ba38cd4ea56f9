import csv
import hashlib
import io
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from mendline.location import Location
from mendline.operators.frames import create_local_df
from mendline.scratch import materialize, scratch_scope, get_scratch_root
from mendline.sinks.csv_folder import read_csv, write_csv
from mendline.sinks.versions import VersionedTable
from tests.builders import read_csv_rows, stopping
from tests.comparison import assert_same_rows

EDGE_CASE_CELLS = [
    None,
    "",
    " padded ",
    'q"t',
    "a,b",
    "l\nf",
    "cr\r\nlf",
    "c\rr",
    "back\\slash",
    "#è",
]


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.write(spark.range(2))
    with stopping(Location, "publish_as"):
        table.write(spark.range(5))
    assert table.read().count() == 2
    assert table.write(spark.range(3)).number == 2


def test_tagged_write_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    first_version = table.write_once("step / 1", lambda: spark.range(2))
    table.write(spark.range(9))
    assert (
        table.write_once("step / 1", lambda: pytest.fail("built again"))
        == first_version
    )


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    prepared_versions = [
        table.prepare(spark.range(size), f"writer {size}") for size in range(6)
    ]
    with ThreadPoolExecutor(len(prepared_versions)) as pool:
        futures = [pool.submit(table.commit, version) for version in prepared_versions]
    [committed_version] = [
        future.result() for future in futures if future.exception() is None
    ]
    assert [
        table.newest(version.tag)
        for version in prepared_versions
        if version != committed_version
    ] == [None] * 5
    assert table.newest() == table.newest(committed_version.tag) == committed_version


def test_stale_commit_is_rejected(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    stale_version = table.prepare(spark.range(1))
    table.write(spark.range(2))
    with pytest.raises(RuntimeError, match="Another job"):
        table.commit(stale_version)


def test_csv_part_files_have_header_and_match_python_csv_writer(spark, tmp_path):
    rows = [
        {"id": row_id, "cell": EDGE_CASE_CELLS[row_id % 10]} for row_id in range(60)
    ]
    write_csv(
        create_local_df(spark, rows, "id int, cell string"),
        tmp_path / "out",
        records_per_file=3,
    )

    expected = io.StringIO()
    csv.writer(expected).writerows(row.values() for row in rows)
    parts = [path.read_bytes() for path in sorted((tmp_path / "out").glob("*.csv"))]
    assert len(parts) >= 20 and all(part.startswith(b"id,cell\r\n") for part in parts)
    assert (
        b"".join(part.removeprefix(b"id,cell\r\n") for part in parts)
        == expected.getvalue().encode()
    )
    round_trip_df = read_csv(spark, tmp_path / "out", "id int, cell string")
    assert_same_rows(round_trip_df, [(row["id"], row["cell"] or None) for row in rows])


def test_csv_overwrite_removes_stale_parts_and_preserves_other_files(spark, tmp_path):
    write_csv(spark.range(100), tmp_path / "out")
    (tmp_path / "out" / "_notes.txt").write_text("kept")
    write_csv(spark.range(0), tmp_path / "out")
    assert {path.read_bytes() for path in (tmp_path / "out").glob("*.csv")} == {
        b"id\r\n"
    }
    assert (tmp_path / "out" / "_notes.txt").read_text() == "kept"
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_failed_csv_write_preserves_existing_files(spark, tmp_path):
    write_csv(spark.range(1), tmp_path / "out")
    with pytest.raises(PySparkException):
        write_csv(
            spark.range(9).select((1 / (col("id") - 8)).alias("id")), tmp_path / "out"
        )
    assert read_csv_rows(tmp_path / "out") == [{"id": "0"}]


def test_reading_partially_written_csv_folder_raises(spark, tmp_path):
    with stopping(Location, "publish_as", at_call=3):
        write_csv(spark.range(100, numPartitions=4), tmp_path / "out")
    with pytest.raises(RuntimeError, match="half replaced"):
        read_csv(spark, tmp_path / "out", "id bigint")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_input_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_dir = get_input_dir(materialize(spark.range(1)))
        assert scoped_dir.is_relative_to(get_scratch_root(spark).uri)
    assert unscoped_dir.exists() and not scoped_dir.exists()
