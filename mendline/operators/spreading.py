"""Repartitioning helpers that preserve parallelism for rows that are small but expensive to process.

Adaptive query execution (AQE) coalesces partitions by compressed size. It would assign thousands of small files,
or of highly compressible logs, to a single task.
"""

from pyspark.sql import DataFrame

from mendline.session import get_conf_bytes, get_parallelism


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for a table scan but far too high for a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, which should identify a row, into partitions that AQE will not coalesce."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`repartition_by_keys` if ``df`` wouldn't fill one partition per core; otherwise skip the shuffle."""
    spark = df.sparkSession
    threshold_bytes = get_parallelism(spark) * get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return (
        repartition_by_keys(df, *keys) if estimated_bytes(df) < threshold_bytes else df
    )
