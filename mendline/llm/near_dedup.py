"""Near-duplicate detection using a chosen-path similarity join over word shingle sets.

1. Deduplicate documents with identical shingle sets, regardless of the number of copies.
2. Build chosen-path trees over MinHash sketches to group similar sets into leaves.
3. Compare all pairs within each leaf, using the full shingle sets.
4. Take the connected components of the resulting edges as the duplicate clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from mendline.llm.arrays import pack_binary
from mendline.llm.batches import rebatch_by_text_bytes, repartition_if_small
from mendline.llm.bloom import anti_join_ids
from mendline.llm.chosen_path import ForestParams, find_leaves
from mendline.llm.components import find_connected_components
from mendline.llm.leaf_comparison import LeafComparison
from mendline.llm.shingles import (
    SKETCH_TOKENS,
    compute_minhash_tokens,
    compute_set_digests,
    compute_shingle_sets,
)
from mendline.llm.texts import valid_text_or_empty
from mendline.operators.joins import salted_join
from mendline.scratch import materialize, new_scratch_folder, scratch_scope


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. An all-pairs comparison block holds about ``block_shingles`` shingles or ``block_sets``
    sets, whichever limit is reached first, but always fits two sets of any size.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.99999
    block_shingles: int = 1 << 20
    block_sets: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "A shingle needs a word, percent lies in (0, 100] and recall in (0, 1)"
            )
        if not 2 <= self.block_sets <= self.block_shingles:
            raise ValueError("A block holds at least two sets, and a shingle for each")


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and that document is kept. Text is
    tokenized on ASCII whitespace, with only A to Z lowercased. A text shorter than one shingle counts as one shingle.
    A text that is null or has no words never matches. Neither does a row with a null id, which is kept with a null
    component. Rows that share an id are treated as one document, which can match on any of its texts. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), valid_text_or_empty().alias("text")
    )
    folder = new_scratch_folder(spark, "near-duplicates")
    with scratch_scope(spark):
        assignments = _assign_components(texts, config)
        assignments.write.parquet(folder.uri)
    return spark.read.schema(assignments.schema).parquet(folder.uri)


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns."""
    return anti_join_ids(docs, find_near_duplicates(docs, config).filter("not kept"))


def _assign_components(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    sketch_fn = partial(_compute_sketches, config.shingle_words)
    sketches = materialize(
        repartition_if_small(texts).mapInArrow(
            sketch_fn, "id long, size long, digest binary, sketch binary"
        )
    )
    distinct_sets = materialize(
        sketches.dropna()
        .groupBy("digest", "size", "sketch")
        .agg(F.min("id").alias("id"))
    )
    canonical_ids = distinct_sets.select("digest", col("id").alias("b"))
    exact_matches = salted_join(
        sketches.select("digest", col("id").alias("a")).dropna(),
        canonical_ids,
        "digest",
        by="a",
    )

    min_weight, max_weight = (
        lit(config.block_shingles // num_sets) for num_sets in (config.block_sets, 2)
    )
    weight = least(greatest("size", min_weight), max_weight).alias("weight")
    forest_params = ForestParams(config.percent / 100, config.recall)
    leaves = find_leaves(
        distinct_sets.select("id", weight, "sketch"),
        forest_params,
        config.block_shingles,
    )
    edges = LeafComparison(
        config.shingle_words, config.percent, config.block_shingles
    ).links(leaves, texts)
    components = find_connected_components(
        materialize(edges.union(exact_matches.select("a", "b")).filter("a != b"))
    )

    component_id = coalesce("component", "id")
    return sketches.join(
        components, sketches["id"] == components["node"], "left"
    ).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _compute_sketches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        sketch = pack_binary(
            compute_minhash_tokens(shingles, offsets).ravel(),
            SKETCH_TOKENS * np.arange(len(offsets)),
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": np.diff(offsets),
                "digest": compute_set_digests(shingles, offsets),
                "sketch": sketch,
            }
        )
