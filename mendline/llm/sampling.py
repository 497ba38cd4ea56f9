"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

_HASH_SPACE_SIZE = 1 << 62


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hash of ``key_col``, independent of partitioning.

    Rows with high hashes are filtered out map-side, so the final sort only sees about twice ``max_rows`` rows.
    """
    key_hash = pmod(xxhash64(lit("sample"), key_col), _HASH_SPACE_SIZE)
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_SPACE_SIZE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_wide_rows(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Take a :func:`bounded_sample` of the keys only, then broadcast semi-join it to avoid shuffling wide rows.

    Rows with a null key are never sampled; rows that share a key are sampled together.
    """
    sampled_keys = bounded_sample(df.select(key_col).dropna(), key_col, max_rows)
    return df.join(broadcast(sampled_keys), key_col, "left_semi")
