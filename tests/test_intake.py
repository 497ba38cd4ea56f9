"""Tests for file intake. All uploads are synthetic, including the undecodable ones."""

import hashlib
import re
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col
from mendline.intake.requests import (
    find_conflicting_requests,
    read_requests,
    upsert_requests,
)
from mendline.plans import intake as plans
from mendline.plans.statements import expand_sql
from mendline.sinks.versions import VersionedTable
from mendline.sources.objects import Bucket
from tests.builders import make_df, read_table_rows, make_upload
from tests.comparison import assert_matches_sql

NAME = "prices_2024_10_30_09_15.csv"
INVALID_NAME_ERROR = "ERROR: Invalid file name format. Expected <prefix>"
INVALID_HEADER_ERROR = "ERROR: CSV must have 'contractid' column"


def uploads(spark, *rows):
    return Bucket(make_df(spark, "stored_object", rows), "intake").uploads()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_each_upload_gets_validation_status_and_unique_transaction_id(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    validation_results = plans.file_intake_job(spark, folder)
    expected_sql = expand_sql(
        "SELECT put_id, file_name, job_status, total_rows FROM {{intake_verdicts}}"
    )
    assert_matches_sql(validation_results.drop("transaction_id"), expected_sql, folder)
    ids = [uuid.UUID(row.transaction_id) for row in validation_results.collect()]
    assert len(set(ids)) == len(ids)


def test_quarantined_files_have_unique_names_and_original_content(spark, awkward):
    content_by_put_id = {
        row["put_id"]: row["content"]
        for row in read_table_rows(awkward, "stored_object")
    }
    quarantined = plans.intake_quarantine(spark, awkward)
    expected_sql = expand_sql(
        "SELECT put_id, file_name, job_status FROM {{intake_verdicts}} WHERE job_status <> 'UPLOADED'"
    )
    assert_matches_sql(
        quarantined.select("put_id", "file_name", "job_status"), expected_sql, awkward
    )

    files = quarantined.collect()
    assert len({file.error_file_name for file in files}) == len(files)
    for file in files:
        content = content_by_put_id[file.put_id]
        assert file.stem + file.extension == file.file_name
        pattern = (
            rf"{re.escape(file.stem)}_error[1-9]\d{{4}}{re.escape(file.extension)}"
        )
        assert re.fullmatch(pattern, file.error_file_name)
        assert (file.size_bytes, file.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )


def test_upsert_replaces_file_rows_even_with_empty_reupload_and_ignores_older_upload(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path)

    def upsert(*rows):
        stored = upsert_requests(read_requests(uploads(spark, *rows)), table)
        return sorted(
            row.contract_id for row in stored.filter("row_no IS NOT NULL").collect()
        )

    assert upsert(
        make_upload(2, NAME, "contractid\na\nb"),
        make_upload(3, f"other_{NAME}", "contractid\nz"),
    ) == ["a", "b", "z"]
    assert upsert(make_upload(4, NAME, "contractid")) == ["z"]
    assert upsert(make_upload(1, NAME, "contractid\nlate")) == ["z"]


def test_conflicting_requests_count_distinct_files_and_prices_with_nulls_duplicates_and_ties(
    spark,
):
    day = date(2024, 10, 29)
    next_day = date(2024, 10, 30)
    rows = [
        ("mixed", day, "a", 1, 1, "9.90"),
        ("mixed", day, "a", 1, 2, "9.9"),
        ("mixed", day, "a", 1, 3, None),
        ("mixed", day, "b", 2, 1, "9.90"),
        ("mixed", day, "b", 2, 1, "9.90"),
        ("mixed", day, "b", 2, 2, None),
        ("mixed", next_day, "a", 3, 1, "5"),
        ("one file", day, "a", 1, 4, "1"),
        ("one file", day, "a", 4, 1, "2"),
        ("one file", day, None, 5, 1, "3"),
        ("tied", day, "c", 6, 1, "8"),
        ("tied", day, "d", 6, 1, "7"),
        ("tied", day, "e", None, 2, "9"),
        (None, None, "f", 7, 1, None),
        (None, None, "g", 8, 1, None),
        (None, None, "empty", 9, None, None),
    ]
    schema = "contract_id string, put_time date, file_name string, put_id long, row_no int, new_price string"
    requests = spark.createDataFrame(rows, schema).withColumn(
        "put_time", col("put_time").cast("timestamp_ntz")
    )
    assert find_conflicting_requests(requests).orderBy("contract_id").collect() == [
        (None, None, 2, 2, 0, "g", None),
        ("mixed", day, 2, 6, 2, "b", None),
        ("tied", day, 3, 3, 3, "d", "7"),
    ]
    assert find_conflicting_requests(requests.limit(0)).collect() == []
