"""All-pairs comparison within leaves, using full shingle sets and blocks of bounded weight.

Different trees produce largely overlapping leaves, so leaves that share a pivot (their most central member) are merged
into a group. Each block emits one edge per member rather than all matching pairs. A group too heavy for one block is
hash-partitioned into several, with the pivot replicated to each, which connects most near-duplicates in linear time.
Only members still unlinked from the pivot are then compared with the rest of their group, and in a large group only
with candidates that could reach the similarity threshold. None of these optimizations loses connectivity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from mendline.llm.arrays import lengths_to_offsets, to_list_array, find_run_offsets
from mendline.llm.batches import rebatch_by_key
from mendline.llm.shingles import find_cluster_leaders, compute_shingle_sets
from mendline.operators.joins import prefilter_by_keys, skew_join
from mendline.operators.ordering import integer_divide
from mendline.scratch import materialize, materialize_with_metrics

# Above this many blocks, indexing a group's non-core shingles is cheaper than comparing its blocks pairwise.
_MAX_UNINDEXED_BLOCKS = 16
# The members sampled to define a large group's core weigh about 1 / _CORE_FRACTION of a block.
_CORE_FRACTION = 32
# Fine enough that sets of up to a few hundred shingles get a separate bucket for each size.
_BUCKETS_PER_DOUBLING = 256
_PASSTHROUGH_COLUMNS = ("id", "pivot", "weight", "indexed", "goes_on")


@dataclass(frozen=True)
class LeafComparison:
    """Links sets of ``shingle_words``-word shingles whose Jaccard similarity is at least ``percent`` percent."""

    shingle_words: int
    percent: int
    block_weight: int

    def links(self, leaves: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` that connect every similar pair within the ``(node, id, weight)`` leaves."""
        groups = self._merge(leaves)
        num_blocks = col("blocks")
        is_pivot = col("id") == col("pivot")
        defines_core = is_pivot | (pmod(F.hash("id"), _CORE_FRACTION * num_blocks) == 0)
        is_indexed = num_blocks > _MAX_UNINDEXED_BLOCKS
        parts = when(
            is_pivot | (is_indexed & defines_core), _all_buckets(num_blocks)
        ).otherwise(array(_hash_bucket(num_blocks)))
        partitioned = groups.withColumn("part", explode(parts)).withColumns(
            {
                "block": xxhash64("pivot", "part"),
                "indexed": is_indexed,
                "in_core": ~is_indexed | defines_core,
                "goes_on": (num_blocks > 1) & (col("part") == _hash_bucket(num_blocks)),
            }
        )
        is_unlinked = col("goes_on") & (col("leader") != col("pivot"))
        compared = self._compare(partitioned, prefilter_by_keys(texts, groups, "id"))
        compared, metrics = materialize_with_metrics(
            compared, loose=count_if(is_unlinked)
        )
        if metrics["loose"]:
            members = compared.filter("goes_on").withColumn("loose", is_unlinked)
            tiles = self._tiles(self._meetings(members))
            tiles = tiles.withColumns(
                {"indexed": lit(False), "in_core": lit(True), "goes_on": lit(False)}
            )
            compared = compared.union(
                self._compare(tiles, members.select("id", "pivot", "text"))
            )
        return compared.select(col("id").alias("a"), col("leader").alias("b"))

    def _merge(self, leaves: DataFrame) -> DataFrame:
        """Merge leaves by pivot, returning ``(pivot, id, weight)`` and each group's number of ``blocks``.

        A leaf's pivot is the member that appears in the most leaves.
        """
        with_leaf_counts = leaves.withColumn(
            "leaves", count("*").over(Window.partitionBy("id"))
        )
        pivots = with_leaf_counts.groupBy("node").agg(
            F.min(struct(-col("leaves"), "id"))["id"].alias("pivot")
        )
        groups = (
            skew_join(leaves, pivots, "node").select("pivot", "id", "weight").distinct()
        )
        block_counts = groups.groupBy("pivot").agg(
            self._blocks_for(lit(True)).alias("blocks")
        )
        return materialize(skew_join(groups, block_counts, "pivot"))

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Assign members to candidate buckets, keyed by the ``meeting`` column.

        Within a bucket, every probe-side member (``seeks``) must be compared with every build-side one (``offers``).
        Two similar members either share a shingle outside their group's core or overlap enough inside it. The first
        case is covered by one bucket per non-core shingle. The second is covered by one bucket per size range, probed
        by members with enough core shingles to match a set of that size. An unindexed group is a single bucket.
        """

        def size_bucket(size: Column) -> Column:
            return floor(_BUCKETS_PER_DOUBLING * log2(size))

        def bucket_entry(
            kind: str, key: Column, is_probe: Column | bool, is_build: bool
        ) -> Column:
            bucket_id = xxhash64("pivot", lit(kind), key)
            return struct(
                bucket_id.alias("meeting"),
                lit(is_probe).alias("seeks"),
                lit(is_build).alias("offers"),
            )

        is_unlinked, size = col("loose"), col("size")
        min_size = integer_divide(self.percent * size + 99, 100)
        max_size = (
            integer_divide(
                (100 + self.percent) * (size - F.size("outside")), self.percent
            )
            - size
        )
        probe_buckets = when(
            is_unlinked & (min_size <= max_size),
            sequence(size_bucket(min_size), size_bucket(max_size)),
        )
        entries = concat(
            transform(
                "outside",
                lambda shingle: bucket_entry("shingle", shingle, is_unlinked, True),
            ),
            transform(
                probe_buckets.otherwise(array()),
                lambda bucket: bucket_entry("size", bucket, True, False),
            ),
            array(bucket_entry("size", size_bucket(size), False, True)),
        )
        entries = when(col("indexed"), entries).otherwise(
            array(bucket_entry("all", lit(0), is_unlinked, True))
        )
        return members.select("id", "pivot", "weight", inline(entries))

    def _tiles(self, bucket_entries: DataFrame) -> DataFrame:
        """Partition both sides of each candidate bucket, with one ``block`` per pair of probe and build partitions.

        Members with both roles go on the probe side, whose partitions are then also paired with each other. The
        shingles around a single edit occur in the same members, so buckets are deduplicated by a membership hash.
        """
        is_probe, is_build, num_rows, num_cols = map(
            col, ["seeks", "offers", "rows", "columns"]
        )
        bucket_stats = bucket_entries.groupBy("meeting").agg(
            self._blocks_for(is_probe).alias("rows"),
            self._blocks_for(~is_probe).alias("columns"),
            F.sum(xxhash64("id", is_probe, is_build).cast("decimal(38,0)")).alias(
                "name"
            ),
            ((F.min("id") < F.max("id")) & bool_or(is_probe) & bool_or(is_build)).alias(
                "needed"
            ),
        )

        def block_id(row: Column, column: Column) -> Column:
            return xxhash64("name", row, column)

        own_row = _hash_bucket(num_rows)
        row_blocks = transform(
            _all_buckets(num_cols), lambda column: block_id(own_row, column)
        )
        self_join_blocks = transform(
            _all_buckets(num_rows),
            lambda row: block_id(
                least(row, own_row), num_cols + greatest(row, own_row)
            ),
        )
        col_blocks = transform(
            _all_buckets(num_rows), lambda row: block_id(row, _hash_bucket(num_cols))
        )
        assigned_blocks = explode(
            when(~is_probe, col_blocks)
            .when(is_build, concat(row_blocks, self_join_blocks))
            .otherwise(row_blocks)
        )
        candidates = skew_join(bucket_entries, bucket_stats.filter("needed"), "meeting")
        return candidates.select(
            assigned_blocks.alias("block"), "id", "pivot", "weight"
        ).distinct()

    def _blocks_for(self, condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / self.block_weight
        )

    def _compare(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        by_block = (
            skew_join(members, texts, texts.drop("text").columns)
            .repartition("block")
            .distinct()
        )
        pivot_first = by_block.sortWithinPartitions(
            "block", col("id") != col("pivot"), "id"
        )
        schema = f"{members.select(*_PASSTHROUGH_COLUMNS).schema.toDDL()}, leader long, size long, outside array<long>, text string"
        return pivot_first.mapInArrow(
            partial(_compare_blocks, self.shingle_words, self.percent), schema
        )


def _compare_blocks(
    shingle_words: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each member's ``leader`` (first member of its in-block cluster) and non-core (``outside``) shingles."""
    for batch in rebatch_by_key(batches, "block"):
        in_core = batch["in_core"].to_numpy(zero_copy_only=False)
        leaders = []
        sizes = []
        non_core = []
        for start, end in pairwise(
            find_run_offsets(batch["block"].to_numpy()).tolist()
        ):
            shingles, offsets = compute_shingle_sets(
                batch["text"][start:end], shingle_words
            )
            leaders.append(start + find_cluster_leaders(shingles, offsets, percent))
            sizes.append(np.diff(offsets))
            is_non_core = np.repeat(~in_core[start:end], sizes[-1])
            if is_non_core.any():
                is_non_core = ~np.isin(shingles, shingles[~is_non_core])
            non_core.append(
                to_list_array(
                    shingles[is_non_core].view(np.int64),
                    lengths_to_offsets(is_non_core)[offsets],
                )
            )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _PASSTHROUGH_COLUMNS},
                "leader": batch["id"].take(np.concatenate(leaders)),
                "size": np.concatenate(sizes),
                "outside": pa.concat_arrays(non_core),
                "text": pc.if_else(batch["goes_on"], batch["text"], None),
            }
        )


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("id"), num_buckets)


def _all_buckets(num_buckets: Column) -> Column:
    return when(num_buckets > 0, sequence(lit(0), num_buckets - 1)).otherwise(array())
