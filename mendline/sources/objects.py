"""Read stored files from a table of uploads or from a folder.

An upload has the columns ``put_id, object_key, put_time, content``. ``put_id`` increases with each upload of a key,
so the upload with the highest id is the key's current object.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    substr,
    transform,
    url_decode,
    when,
)

from mendline.functions.times import timestamp_literal
from mendline.location import Location, PathLike, resolve_location
from mendline.operators.frames import create_local_df, union_all
from mendline.operators.joins import prefilter_by_keys
from mendline.operators.latest import latest_per_key
from mendline.operators.spreading import repartition_by_keys, repartition_if_small
from mendline.scratch import materialize, materialize_with_metrics

_LISTING_SCHEMA = pa.schema(
    {"object_key": pa.string(), "put_id": pa.int64(), "size_bytes": pa.int64()}
)
_READ_BATCH_BYTES = 32 << 20
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|$)"
_PUT_TIME_EXPR = (
    "TIMESTAMP_NTZ '1970-01-01' + put_id * INTERVAL '0.000001' SECOND AS put_time"
)

# Filters a DataFrame on metadata only, without reading object content.
RowFilter = Callable[[DataFrame], DataFrame]


def _keep_all(rows: DataFrame) -> DataFrame:
    return rows


def uploaded_since(start_time: datetime | None) -> RowFilter:
    """Return a filter for uploads at or after ``start_time`` (all if ``None``), to avoid rereading inbox history."""
    return (
        _keep_all
        if start_time is None
        else lambda rows: rows.filter(col("put_time") >= timestamp_literal(start_time))
    )


def get_latest_objects(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per key. All columns are shuffled, so reduce ``content`` to what is needed first."""
    keys = [name for name in ("bucket_name", "object_key") if name in uploads.columns]
    return latest_per_key(uploads, keys, ["put_id"])


def with_sizes(uploads: DataFrame) -> DataFrame:
    """Replace ``content`` with its length, ``size_bytes``."""
    return uploads.withColumn("size_bytes", octet_length("content").cast("long")).drop(
        "content"
    )


def split_lines(objects: DataFrame) -> DataFrame:
    """Split each object's content on LF into ``object_key, line`` rows."""
    lines = split(col("content").cast("string"), "\n")
    return repartition_if_small(objects, "object_key").select(
        "object_key", explode(lines).alias("line")
    )


@dataclass(frozen=True)
class Bucket:
    """One bucket of the ``stored_object`` table, which may be a streaming DataFrame."""

    stored_objects: DataFrame
    name: str

    def uploads(self, row_filter: RowFilter = _keep_all) -> DataFrame:
        return row_filter(
            self.stored_objects.filter(col("bucket_name") == self.name).drop(
                "bucket_name"
            )
        )

    def listing(self) -> DataFrame:
        """List the current objects as ``put_id, object_key, put_time, size_bytes``."""
        return get_latest_objects(with_sizes(self.uploads()))

    def lines(self, row_filter: RowFilter = _keep_all) -> DataFrame:
        """Read the current objects as ``object_key, line``. ``row_filter`` is applied before content is shuffled."""
        return split_lines(
            get_latest_objects(
                self.uploads(row_filter).select("put_id", "object_key", "content")
            )
        )

    def attach_sources(self, requests: DataFrame) -> DataFrame:
        """Add the current ``content`` of each ``source_key``, or null if the object does not exist.

        The latest upload is selected from the key columns alone. A shuffle hash join with the requests as the
        build side then streams the content, so it is never sorted.
        """
        objects = self.uploads().select(
            "put_id", col("object_key").alias("source_key"), "content"
        )
        latest_put_ids = objects.groupBy("source_key").agg(
            F.max("put_id").alias("put_id")
        )
        resolved_requests = materialize(
            requests.join(latest_put_ids, "source_key", "left")
        )
        contents = prefilter_by_keys(objects, resolved_requests, "put_id").distinct()
        join_keys = ["source_key", "put_id"]
        return (
            repartition_by_keys(resolved_requests, *join_keys)
            .hint("shuffle_hash")
            .join(contents, join_keys, "left")
            .drop("put_id")
        )


class Folder:
    """A folder of files. Keys are relative paths, and ``put_id`` is the modification time in microseconds.

    Spark's file sources skip empty files and names that start with ``_`` or ``.``. These can be valid uploads,
    so tasks list the files directly and read the ones that Spark would skip.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.root = resolve_location(spark, path)
        if not self.root.exists():
            raise FileNotFoundError(f"No such folder: {self.root}")

    def listing(self) -> DataFrame:
        """List the files as ``put_id, object_key, put_time, size_bytes``, scanning each directory level in parallel."""
        folders = create_local_df(self.spark, [{"object_key": ""}], "object_key string")
        is_folder = col("object_key").endswith("/")
        files_by_level = []
        while True:
            entries = repartition_by_keys(folders, "object_key").mapInArrow(
                partial(_list_folders, self.root),
                "object_key string, put_id bigint, size_bytes bigint",
            )
            level_df, metrics = materialize_with_metrics(
                entries, folders=count_if(is_folder)
            )
            files_by_level.append(level_df.filter(~is_folder))
            if not metrics["folders"]:
                break
            folders = level_df.filter(is_folder).select("object_key")
        return union_all(files_by_level).selectExpr(
            "put_id", "object_key", _PUT_TIME_EXPR, "size_bytes"
        )

    def uploads(self, row_filter: RowFilter = _keep_all) -> DataFrame:
        """Return the files that pass ``row_filter``, with their content. Files deleted after listing are skipped."""
        files = repartition_by_keys(
            row_filter(self.listing()).drop("size_bytes"), "object_key"
        )
        files_with_content = files.mapInArrow(
            partial(_read_files, self.root), f"{files.schema.toDDL()}, content binary"
        )
        return files_with_content.filter(isnotnull("content"))

    def lines(self, row_filter: RowFilter = _keep_all) -> DataFrame:
        """Read the files as ``object_key, line``. Spark splits large files across tasks, unless they are hidden."""
        is_hidden = col("object_key").rlike(_HIDDEN_PATH_PATTERN)
        lines = self.spark.read.text(
            self.root.uri, lineSep="\n", recursiveFileLookup=True
        )
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        visible_lines = row_filter(
            lines.select(self._key_of(path), col("value").alias("line")).filter(
                ~is_hidden
            )
        )
        hidden_lines = split_lines(
            self.uploads(lambda files: row_filter(files.filter(is_hidden)))
        )
        return visible_lines.select(hidden_lines.columns).union(hidden_lines)

    def attach_sources(self, requests: DataFrame) -> DataFrame:
        """Add the ``source_folder`` from which a copy task streams each ``source_key``."""
        return repartition_by_keys(requests, "source_key").withColumn(
            "source_folder", lit(self.root.uri)
        )

    def _key_of(self, path: Column) -> Column:
        return substr(
            regexp_replace(path, "^file:/+", "/"), lit(len(self.root.uri) + 2)
        ).alias("object_key")


ObjectStore = Bucket | Folder


def _list_folders(
    root: Location, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for prefix in batch["object_key"].to_pylist():
            for entries in (root / prefix[:-1] if prefix else root).scan():
                keys = [
                    prefix + entry.base_name + ("" if entry.is_file else "/")
                    for entry in entries
                ]
                put_ids = [(entry.mtime_ns or 0) // 1000 for entry in entries]
                yield pa.record_batch(
                    [keys, put_ids, [entry.size for entry in entries]],
                    schema=_LISTING_SCHEMA,
                )


def _read_files(
    root: Location, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for num_processed, key in enumerate(batch["object_key"].to_pylist(), start=1):
            try:
                with (root / key).open_input() as source:
                    contents.append(source.read())
                buffered_bytes += len(contents[-1])
            except FileNotFoundError:
                contents.append(None)
            if buffered_bytes >= _READ_BATCH_BYTES or num_processed == batch.num_rows:
                chunk = batch.slice(num_processed - len(contents), len(contents))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def summarize_prefixes(listing: DataFrame) -> DataFrame:
    """Aggregate object counts and sizes per bucket for every prefix at any depth, including the empty prefix.

    Objects are pre-aggregated by parent folder, so only the folder totals are exploded to each ancestor.
    """
    folder_totals = listing.groupBy(
        "bucket_name", regexp_extract("object_key", r"(?s)\A.*/", 0).alias("folder")
    ).agg(
        count(lit(1)).alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("object_key").alias("first_key"),
        F.max("put_time").alias("last_put_time"),
    )
    ancestors = transform(
        sequence(lit(0), regexp_count("folder", lit("/"))),
        lambda depth: when(depth == 0, "").otherwise(
            concat(
                call_function("substring_index", col("folder"), lit("/"), depth),
                lit("/"),
            )
        ),
    )
    return (
        folder_totals.withColumn("prefix", explode(ancestors))
        .groupBy("bucket_name", "prefix")
        .agg(
            F.sum("objects").alias("objects"),
            F.sum("total_bytes").alias("total_bytes"),
            F.min("first_key").alias("first_key"),
            F.max("last_put_time").alias("last_put_time"),
        )
    )
