"""Parse, upsert and classify the repricing requests in accepted files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
)

from mendline.functions.csv_text import cell, records
from mendline.functions.text import is_not_blank, strip
from mendline.intake.checks import UPLOAD_KEY, UPLOADED, IntakePolicy, with_status
from mendline.operators.joins import salted_join, skew_join
from mendline.operators.latest import latest_per_key
from mendline.scratch import materialize
from mendline.sinks.versions import VersionedTable

# The columns of a request file, in positional order. All are strings.
REQUEST_COLUMNS = ("contract_id", "new_price", "note")


def read_requests(
    uploads: DataFrame, policy: IntakePolicy = IntakePolicy()
) -> DataFrame:
    """Parse the records of the latest accepted upload for each file name, numbered by ``row_no``.

    A file with no records yields one placeholder row with a null ``row_no``, to record that it was uploaded.
    """
    accepted = with_status(uploads, policy).filter(col("job_status") == UPLOADED)
    latest_files = latest_per_key(
        accepted.select("file_name", *UPLOAD_KEY, "put_time", "content"),
        ["file_name"],
        UPLOAD_KEY,
    )
    data_records = F.filter(
        records(col("content").cast("string")),
        lambda record, position: (position > 0) & is_not_blank(cell(record, 0)),
    )
    exploded = latest_files.select(
        "put_id",
        "put_time",
        "file_name",
        posexplode_outer(data_records).alias("position", "record"),
    )
    request_cols = {
        name: cell(col("record"), position)
        for position, name in enumerate(REQUEST_COLUMNS)
    }
    return (
        exploded.withColumns({"row_no": col("position") + 1, **request_cols})
        .withColumn("contract_id", strip(col("contract_id")))
        .replace("", None, list(REQUEST_COLUMNS))
        .drop("position", "record")
    )


def upsert_requests(requests: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert ``requests`` by file name and return the updated table. A newer upload replaces all rows of its file."""
    if table.newest() is not None:
        existing = table.read()
        latest_put_ids = existing.groupBy("file_name").agg(
            F.max("put_id").alias("stored_put_id")
        )
        updates = skew_join(requests, latest_put_ids, "file_name", "left")
        updates = updates.filter(
            isnull("stored_put_id") | (col("put_id") > col("stored_put_id"))
        )
        unchanged = skew_join(
            existing, updates.select("file_name").distinct(), "file_name", "left_anti"
        )
        requests = unchanged.unionByName(updates.drop("stored_put_id")).select(
            *requests.columns
        )
    return table.read(table.write(requests))


def classify_requests(
    requests: DataFrame, contracts: DataFrame, active_status: str
) -> DataFrame:
    """Add each request's CRM contract status as ``standing``: ``ACTIVE``, ``INACTIVE`` or ``UNKNOWN``."""
    standing = when(col("status") == active_status, "ACTIVE").otherwise("INACTIVE")
    contract_lookup = contracts.select(
        col("id").alias("contract_id"), standing.alias("standing")
    )
    return salted_join(
        materialize(requests), contract_lookup, "contract_id", "left", by="put_id"
    ).withColumn(
        "standing", when(isnotnull("row_no"), coalesce("standing", lit("UNKNOWN")))
    )


def get_invalid_requests(classified: DataFrame) -> DataFrame:
    """Return the requests that can't be repriced, with a ``reason`` column."""
    return classified.filter(col("standing") != "ACTIVE").withColumnRenamed(
        "standing", "reason"
    )


def summarize_requests_by_file(classified: DataFrame) -> DataFrame:
    """Count each file's requests by ``standing``, and those that duplicate a contract within the file."""
    standing_by_column = {
        "active_rows": "ACTIVE",
        "inactive_rows": "INACTIVE",
        "unknown_rows": "UNKNOWN",
    }
    return classified.groupBy("file_name").agg(
        count("row_no").alias("total_rows"),
        *(
            count_if(col("standing") == standing).alias(name)
            for name, standing in standing_by_column.items()
        ),
        (count("row_no") - count_distinct("contract_id")).alias("repeated_rows"),
    )


def find_conflicting_requests(requests: DataFrame) -> DataFrame:
    """Return contracts with repricing requests in multiple files on the same day, along with the latest request.

    Two distinct counts in one aggregation would triple the shuffled rows. Instead, files are counted by flagging one
    request per file and contract, which needs no shuffle after :func:`read_requests`, and prices by grouping on them.
    """
    # Rows are shuffled in key order. Rows from the same day share file names, so this order compresses well.
    group_keys = ["upload_day", "contract_id"]
    is_first_in_file = (
        row_number().over(
            Window.partitionBy("file_name", *group_keys).orderBy("new_price")
        )
        == 1
    )
    per_price = (
        requests.filter(isnotnull("row_no"))
        .withColumn("upload_day", col("put_time").cast("date"))
        .withColumn("counted_file", when(is_first_in_file, col("file_name")))
        .groupBy(*group_keys, "new_price")
        .agg(
            count("counted_file").alias("files"),
            count(lit(1)).alias("requests"),
            F.max(struct("put_id", "row_no", "file_name")).alias("last"),
        )
    )
    latest_request = F.max(struct("last.*", "new_price"))
    return (
        per_price.groupBy(*group_keys)
        .agg(
            F.sum("files").alias("files"),
            F.sum("requests").alias("requests"),
            count("new_price").alias("distinct_prices"),
            latest_request.file_name.alias("last_file_name"),
            latest_request.new_price.alias("last_price"),
        )
        .filter(col("files") > 1)
        .select(
            "contract_id",
            "upload_day",
            "files",
            "requests",
            "distinct_prices",
            "last_file_name",
            "last_price",
        )
    )
