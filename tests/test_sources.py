import os
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import spark_partition_id
from mendline.sources.objects import Folder, uploaded_since
from mendline.sources.tables import Tables
from tests.builders import run
from tests.comparison import assert_same_rows


def test_catalog_tables_are_read_with_their_declared_schema(spark):
    spark.sql(
        "SELECT 'extra' AS other, 'a@x.example' AS EMAIL, 7 AS Id"
    ).createOrReplaceGlobalTempView("people")
    tables = Tables.in_catalog(
        spark, "default", names={"crm_contact": "global_temp.people"}
    )
    assert tables["crm_contact"].dtypes == [("id", "string"), ("email", "string")]
    assert_same_rows(tables["crm_contact"], [("7", "a@x.example")])
    assert tables.as_stored("crm_contact").columns == ["other", "EMAIL", "Id"]
    assert (
        "crm_contact" in tables and "crm_asset" not in tables and "../x" not in tables
    )


def test_folder_reads_empty_hidden_and_nested_files_with_modification_times(
    spark, tmp_path
):
    contents = {
        "empty.csv": b"",
        "_under": b"u",
        ".dot": b"d",
        "a b/100% è/x.gz": b"\xff",
    }
    modified_at = datetime(2024, 10, 6, 2, 30, 0, 250000)
    epoch_seconds = modified_at.replace(tzinfo=UTC).timestamp()
    for key, content in contents.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(content)
        os.utime(tmp_path / key, (epoch_seconds, epoch_seconds))
    expected = [
        (int(epoch_seconds * 1_000_000), key, modified_at, content)
        for key, content in contents.items()
    ]
    assert_same_rows(Folder(spark, tmp_path).uploads(), expected)


def test_lines_splits_large_file_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "a+b 100% è").mkdir()
    (tmp_path / "a+b 100% è/log").write_text("\n".join(map(str, range(2000))))
    lines_df = Folder(spark, tmp_path).lines()
    assert_same_rows(
        lines_df, [("a+b 100% è/log", str(number)) for number in range(2000)]
    )
    assert lines_df.select(spark_partition_id()).distinct().count() > 1


def test_lines_reads_each_file_once_including_hidden_files(spark, tmp_path):
    keys = [
        "e1/a.jsonl",
        "e1/_part.jsonl",
        "e1/.dot",
        "_e2/a",
        "e3/_a=b",
        "e3/b._COPYING_",
        "e3/_metadata",
    ]
    for key in keys:
        (tmp_path / key).parent.mkdir(exist_ok=True)
        (tmp_path / key).write_text("1\n2")
    assert_same_rows(
        Folder(spark, tmp_path).lines(), [(key, line) for key in keys for line in "12"]
    )


def test_file_deleted_after_listing_is_skipped(spark, tmp_path):
    for name in ("stays", "goes"):
        (tmp_path / name).write_text(name)
    uploads_df = Folder(spark, tmp_path).uploads()
    (tmp_path / "goes").unlink()
    assert_same_rows(uploads_df.select("content"), [(b"stays",)])


def test_reads_only_files_modified_at_or_after_cutoff(spark, tmp_path):
    cutoff = datetime(2024, 10, 30, tzinfo=UTC)
    for name, age_seconds in {"before": 1, "at": 0}.items():
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (0, cutoff.timestamp() - age_seconds))
    assert_same_rows(
        Folder(spark, tmp_path).uploads(uploaded_since(cutoff)).select("content"),
        [(b"at",)],
    )


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Folder(spark, tmp_path / "typo")
