"""Plans for ingesting and validating uploaded repricing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from mendline.functions.paths import extension, stem
from mendline.intake import requests
from mendline.intake.checks import file_faults
from mendline.intake.job import IntakeResult, take_in
from mendline.intake.ledger import IntakeLedger
from mendline.plans.defaults import SETTINGS, bucket, write_and_reload
from mendline.scratch import materialize, new_scratch_folder
from mendline.sinks.versions import VersionedTable
from mendline.sources.tables import Tables


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket(spark, data_dir, "intake").uploads()


def _run_intake(spark: SparkSession, data_dir: str) -> IntakeResult:
    folder = new_scratch_folder(spark, "intake")
    return take_in(
        _read_uploads(spark, data_dir),
        IntakeLedger(spark, folder / "ledger"),
        folder / "errors",
    )


def file_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register or quarantine every upload, and return the status of each."""
    results_df = _run_intake(spark, data_dir).verdicts
    return results_df.select(
        "put_id", "file_name", "job_status", "total_rows", "transaction_id"
    )


def intake_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register or quarantine every upload, and return metadata for the quarantined files."""
    file_name = col("file_name")
    return _run_intake(spark, data_dir).quarantined.select(
        "put_id",
        "file_name",
        "job_status",
        stem(file_name).alias("stem"),
        extension(file_name).alias("extension"),
        "error_file_name",
        "size_bytes",
        "sha256",
    )


def intake_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every validation check for each upload."""
    return file_faults(_read_uploads(spark, data_dir)).drop("object_key")


def intake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records from accepted files into a single table."""
    table = VersionedTable(spark, new_scratch_folder(spark, "requests"))
    stored_df = requests.upsert_requests(
        requests.read_requests(_read_uploads(spark, data_dir)), table
    )
    return stored_df.filter(isnotnull("row_no")).select(
        "put_id", "row_no", "file_name", *requests.REQUEST_COLUMNS
    )


def intake_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine requests for unknown or inactive contracts, and count each file's requests by contract status."""
    contracts_df = Tables.in_folder(spark, data_dir)["crm_contract"]
    requests_df = requests.read_requests(_read_uploads(spark, data_dir))
    classified_df = materialize(
        requests.classify_requests(requests_df, contracts_df, SETTINGS.codes.active)
    )
    write_and_reload("request-rejects", requests.get_invalid_requests(classified_df))
    return requests.summarize_requests_by_file(classified_df)


def intake_repeated_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts with repricing requests for the same day in multiple files."""
    return requests.find_conflicting_requests(
        requests.read_requests(_read_uploads(spark, data_dir))
    )
