"""Deduplicate DataFrames to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, max_by, spark_partition_id, struct


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort lowest), plus any per-key ``aggregates``.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless of skew. This
    also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys]
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    grouped_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row"), *extra_aggs
    )
    return grouped_df.select(*_unpack_row_columns(df, keys), *aggregates)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming duplicates are identical. On a stream, keep the first to arrive.

    Streaming deduplication has no map-side combine, so rows are first deduplicated by key and input partition ID.
    At most one row per task then reaches the key's shuffle partition.
    """
    if df.isStreaming:
        partially_deduped_df = df.withColumn(
            "_task", spark_partition_id()
        ).dropDuplicates([*keys, "_task"])
        return partially_deduped_df.drop("_task").dropDuplicates(list(keys))
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(first(struct(*value_cols)).alias("_row"))
        .select(*_unpack_row_columns(df, keys))
    )


def _unpack_row_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [
        col(name) if name in keys else col("_row")[name].alias(name)
        for name in df.columns
    ]
