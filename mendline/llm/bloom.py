"""Bloom filters that let most rows bypass a shuffle.

A filter is a table of 64-bit words, sized from the measured key count. Each key sets a few bits in a single word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from mendline.llm.arrays import pack_binary, find_run_offsets, unpack_binary
from mendline.scratch import materialize_with_metrics

MAX_BROADCAST_WORDS = 1 << 22
_BITS_SET_PER_KEY = 5
_KEYS_PER_WORD = 2
_SHARD_WORDS = 1 << 16
_PARTIAL_WORD_DTYPE = np.dtype([("offset", "<u2"), ("once", "<u8"), ("twice", "<u8")])


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of size ``words``. ``table`` holds only the ``stored_words`` words that can match a key."""

    table: DataFrame
    words: int
    stored_words: int

    def split(
        self,
        df: DataFrame,
        key_hash: Column,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is definitely not.

        A filter of up to ``max_broadcast_words`` is broadcast to avoid a shuffle; a larger one uses a shuffle join.
        """
        word_index, mask = _word_index_and_mask(key_hash, self.words)
        table = (
            broadcast(self.table)
            if self.stored_words <= max_broadcast_words
            else self.table
        )
        probes = df.select(
            struct("*").alias("row"), word_index.alias("probed"), mask.alias("mask")
        )
        all_bits_set = (col("probed") == col("word")) & (
            col("bits").bitwiseAND(col("mask")) == col("mask")
        )
        candidates, unmatched = (
            probes.join(table, all_bits_set, how).select("row.*")
            for how in ("left_semi", "left_anti")
        )
        return candidates, unmatched


def doc_id_hash() -> Column:
    """Return the key hash used by :func:`build_id_filter`. All null ids hash to the same value."""
    return xxhash64(col("doc_id").cast("long"))


def build_id_filter(df: DataFrame) -> BloomFilter:
    """Build a Bloom filter on ``doc_id``. Scans ``df`` twice."""
    num_words = df.count() // _KEYS_PER_WORD + 1
    word_index, mask = _word_index_and_mask(doc_id_hash(), num_words)
    return _materialize_filter(
        df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits")), num_words
    )


def build_duplicate_key_filter(
    df: DataFrame, key_hash: Column, row_count: int
) -> BloomFilter:
    """Build a Bloom filter of the keys that occur more than once in ``df``, sized for ``row_count`` rows.

    Each task tracks which bits its rows set at least once and at least twice. These partial filters are merged
    per shard, where a bit set by two of them counts as set twice. A key adds only one word to a partial filter
    regardless of its frequency, and no task ever holds the whole filter.
    """
    num_words = row_count // _KEYS_PER_WORD + 1
    word_index, mask = _word_index_and_mask(key_hash, num_words)
    merged = (
        df.select(word_index.alias("word"), mask.alias("mask"))
        .mapInArrow(_build_partial_filters, "shard long, words binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_merge_shards, "word long, bits long")
    )
    return _materialize_filter(
        merged.filter(bit_count("bits") >= _BITS_SET_PER_KEY), num_words
    )


def anti_join_ids(
    docs: DataFrame, ids: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``. Null ids never match.

    If a Bloom filter of the ids is small enough to broadcast, only the documents that match it are shuffled.
    """
    id_filter = build_id_filter(ids)
    if id_filter.stored_words > max_broadcast_words:
        return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs["*"])
    candidates, unmatched = id_filter.split(docs, doc_id_hash(), max_broadcast_words)
    return unmatched.unionByName(
        candidates.join(ids.select("doc_id"), "doc_id", "left_anti")
    )


def _word_index_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Each bit comes from a separate lane of the word, so none collide."""
    lane_width = 64 // _BITS_SET_PER_KEY
    positions = (
        pmod(F.hash(lit(lane), key_hash), lane_width) + lane * lane_width
        for lane in range(_BITS_SET_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return pmod(key_hash, lit(num_words).cast("long")), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def _materialize_filter(table: DataFrame, num_words: int) -> BloomFilter:
    materialized, metrics = materialize_with_metrics(table)
    return BloomFilter(materialized, num_words, metrics["rows"])


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by("word")
        word_index = sorted_batch["word"].to_numpy()
        mask = sorted_batch["mask"].to_numpy()
        run_starts = find_run_offsets(word_index)[:-1]
        bit_counts = np.add.reduceat(
            np.unpackbits(mask.view(np.uint8)).reshape(-1, 64),
            run_starts,
            dtype=np.int32,
        )
        shard, offset = np.divmod(word_index[run_starts], _SHARD_WORDS)
        partial = np.empty(len(run_starts), _PARTIAL_WORD_DTYPE)
        partial["offset"] = offset
        partial["once"] = np.packbits(bit_counts > 0).view("<u8")
        partial["twice"] = np.packbits(bit_counts > 1).view("<u8")
        shard_offsets = find_run_offsets(shard)
        yield pa.record_batch(
            {
                "shard": shard[shard_offsets[:-1]],
                "words": pack_binary(partial, shard_offsets),
            }
        )


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partial_filters() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            words, row_offsets = unpack_binary(batch["words"], _PARTIAL_WORD_DTYPE)
            yield from zip(
                batch["shard"].to_pylist(),
                (words[start:end] for start, end in pairwise(row_offsets)),
            )

    for shard, partials in groupby(iter_partial_filters(), itemgetter(0)):
        set_once, set_twice = np.zeros((2, _SHARD_WORDS), np.uint64)
        for _, partial in partials:
            offset = partial["offset"]
            set_twice[offset] |= partial["twice"] | (set_once[offset] & partial["once"])
            set_once[offset] |= partial["once"]
        nonzero_offsets = np.flatnonzero(set_twice)
        yield pa.record_batch(
            {
                "word": shard * _SHARD_WORDS + nonzero_offsets,
                "bits": set_twice[nonzero_offsets].view(np.int64),
            }
        )
