"""Default settings and shared helpers for the predefined plans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mendline.reconciliation.settings import RunSettings
from mendline.scratch import new_scratch_folder
from mendline.sinks.versions import VersionedTable
from mendline.sources.objects import Bucket
from mendline.sources.tables import Tables

# A fixed run time keeps plan results deterministic. The underlying jobs take it as an argument.
RUN_TIME = datetime(2024, 10, 30, 23, 30)
SETTINGS = RunSettings(RUN_TIME)


def bucket(spark: SparkSession, data_dir: str, name: str) -> Bucket:
    return Bucket(Tables.in_folder(spark, data_dir)["stored_object"], name)


def write_and_reload(label: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table and read it back."""
    table = VersionedTable(df.sparkSession, new_scratch_folder(df.sparkSession, label))
    return table.read(table.write(df))
