"""Look up input tables by name, regardless of where they are stored."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mendline.location import PathLike, resolve_location
from mendline.session import get_conf_bytes, get_parallelism
from mendline.sinks.versions import VersionedTable
from mendline.sources.schemas import SCHEMAS

# By default, Spark ignores files more than a week older than the latest file it has seen.
_UNLIMITED_FILE_AGE = "1000000d"
_PARTITIONS_PER_CORE = 4


@dataclass(frozen=True)
class Tables:
    """Input table lookup: ``tables["crm_asset"]`` returns the table with its declared schema.

    ``read(name, schema)`` loads a table, with its stored schema if ``schema`` is ``None``; ``has`` checks if it exists.
    """

    spark: SparkSession
    read: Callable[[str, str | None], DataFrame]
    has: Callable[[str], bool]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: PathLike) -> Tables:
        """Read each table from the Parquet file or folder ``<folder>/<name>.parquet``."""
        root = resolve_location(spark, folder)

        def read(name: str, schema: str | None) -> DataFrame:
            reader = spark.read.schema(schema) if schema else spark.read
            return reader.parquet((root / f"{name}.parquet").uri)

        return cls(spark, read, lambda name: (root / f"{name}.parquet").exists())

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        database: str | None = None,
        names: Mapping[str, str] | None = None,
    ) -> Tables:
        """Read tables from ``database``, or the current database. ``names`` overrides individual table identifiers."""

        def resolve_identifier(name: str) -> str:
            return (names or {}).get(name) or (
                f"{database}.{name}" if database else name
            )

        return cls(
            spark,
            lambda name, schema: conform_to_schema(
                spark.table(resolve_identifier(name)), schema
            ),
            lambda name: spark.catalog.tableExists(resolve_identifier(name)),
        )

    @classmethod
    def of(cls, spark: SparkSession, **dfs: DataFrame) -> Tables:
        """Wrap DataFrames that the caller has already loaded, for example over JDBC."""
        return cls(
            spark,
            lambda name, schema: conform_to_schema(dfs[name], schema),
            dfs.__contains__,
        )

    def replacing(self, **dfs: DataFrame) -> Tables:
        """Return a copy in which the given DataFrames override the tables of the same name."""
        overrides = Tables.of(self.spark, **dfs)
        return Tables(
            self.spark,
            lambda name, schema: (overrides if overrides.has(name) else self).read(
                name, schema
            ),
            lambda name: overrides.has(name) or self.has(name),
        )

    def continued_from(self, folder: PathLike) -> Tables:
        """Return a copy in which each table is overridden by its latest version under ``folder``, if one exists."""
        versioned_tables = {
            name: VersionedTable(
                self.spark, resolve_location(self.spark, folder) / name
            )
            for name in SCHEMAS
        }
        return self.replacing(
            **{
                name: table.read()
                for name, table in versioned_tables.items()
                if table.newest()
            }
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, SCHEMAS.get(name))

    def __contains__(self, name: str) -> bool:
        return re.fullmatch(r"\w+", name, re.ASCII) is not None and self.has(name)

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with its stored schema, including undeclared columns."""
        return self.read(name, None)


def conform_to_schema(df: DataFrame, schema: str | None) -> DataFrame:
    """Select the columns of ``schema`` and cast them to its types."""
    if schema is None:
        return df
    fields = StructType.fromDDL(schema)
    return df.select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in fields)
    )


def stream_table(
    spark: SparkSession, folder: PathLike, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``<folder>/<name>.parquet`` with the declared schema.

    Files are read regardless of their modification time. A backlog is processed in micro-batches of
    ``files_per_batch`` files, or by default a few partitions per core.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        reader = reader.option(
            "maxBytesPerTrigger",
            _PARTITIONS_PER_CORE * get_parallelism(spark) * partition_bytes,
        )
    # The file source requires a directory or a glob; using a glob lets the path match a single file too.
    return reader.parquet((resolve_location(spark, folder) / f"{{{name}.parquet}}").uri)
