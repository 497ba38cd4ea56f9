"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from mendline.plans import streams as plans
from mendline.plans.statements import expand_sql, load_sql
from mendline.reconciliation.settings import RunSettings
from mendline.sources.objects import Bucket
from mendline.sources.tables import Tables, stream_table
from mendline.streaming import archival, corrections, intake, loads
from tests.builders import NOW, make_arrow_table, read_table_rows
from tests.comparison import assert_matches_sql

SETTINGS = RunSettings(NOW)
INTAKE_LEDGER_SQL = expand_sql("""
    SELECT min(put_id) AS first_put_id, file_name, job_status, arg_max(total_rows, put_id) AS total_rows
    FROM {{intake_verdicts}}
    GROUP BY file_name, job_status, if(job_status = 'UPLOADED', NULL, put_id)
""")


class MicroBatchFeeder:
    """Write shuffled table rows to a folder in batches, each file dated 30 days earlier than the previous one."""

    PORTIONS = 3

    def __init__(self, spark, source, folder):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.still = Tables.in_folder(spark, source)
        self.rows = {}

    def of(self, table):
        rows = read_table_rows(self.source, table)
        self.rows[table] = random.Random(table).sample(rows, len(rows))
        (self.folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        return stream_table(self.spark, self.folder, table, files_per_batch=1)

    def in_bucket(self, bucket_name):
        return Bucket(self.of("stored_object"), bucket_name).uploads()

    def deliver(self, *batch_indices):
        for table, rows in self.rows.items():
            for batch_index in batch_indices:
                staging_path = self.folder / "draft"
                pq.write_table(
                    make_arrow_table(table, rows[batch_index :: self.PORTIONS]),
                    staging_path,
                )
                os.utime(staging_path, (0, time.time() - batch_index * 30 * 86_400))
                staging_path.rename(
                    self.folder / f"{table}.parquet/{batch_index}.parquet"
                )


JOBS = {
    "activation_date_patch": lambda feeder: partial(
        corrections.activation_patches,
        feeder.of("crm_asset"),
        feeder.still,
        settings=SETTINGS,
    ),
    "termination_reason_patch": lambda feeder: partial(
        corrections.termination_reasons,
        feeder.of("crm_order"),
        feeder.still,
        settings=SETTINGS,
    ),
    "load_errors_by_code": lambda feeder: partial(
        loads.error_counts, feeder.in_bucket("errors")
    ),
    "run_completions": lambda feeder: partial(
        loads.run_completions, feeder.of("run_ledger"), feeder.of("load_execution")
    ),
    "archival_queue": lambda feeder: partial(
        archival.archival_queue,
        feeder.of("doc_job"),
        feeder.still["doc_meta"],
        run_time=NOW,
    ),
    "intake_by_hour": lambda feeder: partial(
        intake.hourly_intake, feeder.in_bucket("intake")
    ),
    "upload_bursts": lambda feeder: partial(
        intake.upload_bursts, feeder.in_bucket("intake")
    ),
}
PLANS = {
    "activation_date_patch": plans.stream_activation_patch,
    "termination_reason_patch": plans.stream_termination_reasons,
    "load_errors_by_code": plans.stream_load_error_counts,
    "run_completions": plans.stream_run_completion,
    "archival_queue": plans.stream_archival_queue,
    "intake_by_hour": plans.stream_intake_hourly,
    "upload_bursts": plans.stream_intake_bursts,
}


@pytest.fixture
def arrivals(spark, awkward, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return MicroBatchFeeder(spark, awkward, tmp_path / "in")


def uncommit_last_batch(folder):
    """Delete the last checkpoint commit to simulate a crash after the sink write, so a restart replays the batch."""
    last_commit = max(
        (path for path in (folder / "checkpoint/commits").glob("[0-9]*")),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_running_stream_processes_new_files_with_rocksdb_state_store(
    spark, arrivals, awkward, tmp_path
):
    original_conf = spark.conf.getAll
    job = intake.hourly_intake(arrivals.in_bucket("intake"), tmp_path / "out")
    query = job.start("100 milliseconds")
    try:
        arrivals.deliver(0, 1, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), load_sql("intake_by_hour"), awkward)
    assert "rocksdb" in query.lastProgress.json and spark.conf.getAll == original_conf


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, arrivals, awkward, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1"})
    arrivals.of("stored_object")
    arrivals.deliver(0, 1, 2)
    uploads_df = Bucket(
        stream_table(spark, arrivals.folder, "stored_object"), "intake"
    ).uploads()
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert_matches_sql(
        intake.hourly_intake(uploads_df, tmp_path / "out").catch_up(),
        load_sql("intake_by_hour"),
        awkward,
    )
    assert len(list((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))) == 3


def test_streaming_intake_matches_batch_ledger_on_sample_data(spark, sample):
    ledger_df = plans.file_intake_stream_job(spark, sample)
    assert_matches_sql(
        ledger_df.drop("input_file_name", "transaction_id"), INTAKE_LEDGER_SQL, sample
    )
