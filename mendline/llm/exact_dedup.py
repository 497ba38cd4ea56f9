"""Exact document deduplication, done in two passes so that only candidate duplicates are shuffled.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. The first
pass builds a Bloom filter of possibly duplicated digests. In the second, rows that don't match the filter skip the
shuffle, and the rest are grouped by their full SHA-256 digest, so false positives don't affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from mendline.llm.batches import repartition_if_small
from mendline.llm.bloom import (
    MAX_BROADCAST_WORDS,
    BloomFilter,
    build_id_filter,
    build_duplicate_key_filter,
    doc_id_hash,
)
from mendline.llm.texts import collapse_whitespace, valid_text_or_empty
from mendline.operators.joins import salted_join
from mendline.scratch import materialize, materialize_with_metrics


def find_exact_duplicates(
    docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary text ``digest`` for each input row.

    ``keep_id`` is the smallest id among equal texts. Every occurrence of a repeated row is returned and counted,
    with the same ``kept`` value. Null ids sort last and are kept only if their group has no non-null id. Null and
    empty texts form one group. Other columns are ignored.
    """
    digests, duplicate_filter = _build_digests_and_filter(docs)
    candidates, unique_digests = duplicate_filter.split(
        digests, xxhash64("digest"), max_broadcast_words
    )
    candidates = materialize(candidates)
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique_digests.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return singletons.unionByName(
        salted_join(candidates, groups, "digest", by="doc_id")
    ).select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest")


def drop_exact_duplicates(
    docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Deduplicate documents by text, keeping all columns of the row with the smallest id (nulls last).

    Ties on text and id are broken arbitrarily. Map-side aggregation means each task shuffles only one row per text.
    """
    digests, duplicate_filter = _build_digests_and_filter(docs)
    candidate_digests, _ = duplicate_filter.split(
        digests, xxhash64("digest"), max_broadcast_words
    )
    # Select candidates by id to avoid hashing all the other texts a second time.
    candidates, unique_docs = build_id_filter(candidate_digests).split(
        docs, doc_id_hash(), max_broadcast_words
    )
    min_id_row = min_by(struct("*"), struct(isnull("doc_id"), "doc_id"))
    return unique_docs.unionByName(
        candidates.groupBy(_text_digest())
        .agg(min_id_row.alias("document"))
        .select("document.*")
    )


def _build_digests_and_filter(docs: DataFrame) -> tuple[DataFrame, BloomFilter]:
    texts = repartition_if_small(docs.select("doc_id", "text"))
    digests, metrics = materialize_with_metrics(
        texts.select("doc_id", _text_digest().alias("digest"))
    )
    return digests, build_duplicate_key_filter(
        digests, xxhash64("digest"), metrics["rows"]
    )


def _text_digest() -> Column:
    return unhex(sha2(collapse_whitespace(valid_text_or_empty()), 256))
