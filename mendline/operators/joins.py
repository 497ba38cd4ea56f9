"""Skew-tolerant equi-joins for large tables, where one key (or null) may account for much of the left side.

Inner, left, semi and anti joins are supported and return the same rows as a regular join. Spark still broadcasts
a side that it considers small enough.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from mendline.operators.spreading import estimated_bytes
from mendline.session import get_max_broadcast_bytes, get_conf_bytes

_SAMPLE_BYTES = 256 << 20
_MAX_SALTED_KEYS = 100
_MAX_TRACKED_KEYS = 3_000
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16
_BROADCAST_BYTES_PER_WORD = 32


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a skewed partition across tasks.

    AQE only does this if both sides come directly from the join's own shuffles and nothing downstream relies on its
    partitioning; an adjacent aggregate or join on the same key silently disables it. Adding a hash of the key as
    an extra join key forces dedicated shuffles.
    """
    keys = _as_key_list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Join keys must have the same type on both sides: {', '.join(mismatched_keys)}"
        )
    key_hash = xxhash64(*keys).alias("_route")
    return (
        left.select("*", key_hash)
        .join(right.select("*", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    by: str,
) -> DataFrame:
    """Sample ``left``, salt its hot keys using its ``by`` column, and run a :func:`skew_join`.

    AQE detects skew by compressed size, so it underestimates keys whose rows compress well. Sampling counts rows
    instead, at the cost of an extra scan of the key, so ``left`` should be a filtered table. Later filters are not
    pushed down into it. Sampling is skipped if either side is small enough to broadcast.
    """
    keys = _as_key_list(on)
    key_hash = xxhash64(*keys)
    hot_key_buckets = (
        _estimate_salt_buckets(left, key_hash)
        if _is_large_table(left) and _is_large_table(right)
        else {}
    )
    if not hot_key_buckets:
        return skew_join(left, right, keys, how)

    buckets_by_hash = map_from_arrays(
        lit(list(hot_key_buckets)).cast("array<bigint>"),
        lit(list(hot_key_buckets.values())),
    )
    num_buckets = coalesce(try_element_at(buckets_by_hash, key_hash), lit(1))
    # The partition ID spreads exact duplicates and, unlike a random salt, is stable across task retries.
    salted_left = left.withColumn(
        "_salt", (pmod(F.hash(by), num_buckets) + spark_partition_id()) % num_buckets
    )
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return skew_join(salted_left, replicated_right, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, max_words: int | None = None
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``lookup_df`` at the scan, so that a later exact join shuffles less.

    A small key set is broadcast. A larger one is counted, so ``lookup_df`` should be materialized, and turned into
    a Bloom filter sized for that count, with three bits of one 64-bit word per key. The filter is capped at
    ``max_words``, which defaults to what the session can broadcast. If the cap would let most rows through, ``df``
    is returned unfiltered.
    """
    keys_df = lookup_df.select(col(key).try_cast(df.schema[key].dataType).alias(key))
    if not _is_large_table(keys_df):
        return df.join(keys_df, key, "left_semi")
    num_keys = keys_df.count()
    max_words = (
        max_words
        or get_max_broadcast_bytes(df.sparkSession) // _BROADCAST_BYTES_PER_WORD
    )
    if num_keys > max_words * _MAX_KEYS_PER_WORD:
        return df
    num_words = min(num_keys // _KEYS_PER_WORD + 1, max_words)
    word_index = pmod(xxhash64(key), num_words)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, pmod(hash({seed}, `{key}`), 64))" for seed in range(3)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _estimate_salt_buckets(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the salt bucket count per hot key, so each bucket is at most a quarter of a shuffle partition."""
    fraction = _SAMPLE_BYTES / max(estimated_bytes(df), _SAMPLE_BYTES)
    sample_df = df.select(key_hash.alias("key")).sample(fraction, seed=0)
    num_rows, top_keys = sample_df.selectExpr(
        "count(*)", f"approx_top_k(key, {_MAX_SALTED_KEYS}, {_MAX_TRACKED_KEYS})"
    ).first()
    total_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_by_key = {
        key: math.ceil(count / num_rows * total_buckets) for key, count in top_keys
    }
    return {key: count for key, count in buckets_by_key.items() if count > 1}


def _is_large_table(df: DataFrame) -> bool:
    broadcast_threshold = get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return not df.isStreaming and estimated_bytes(df) > broadcast_threshold


def _as_key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
