"""Chosen-path trees, which bucket similar sets into small nodes.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018. Every node samples a few
MinHash tokens per branch, and a set is routed to the child keyed by its values for those tokens. Similar sets tend
to share a child, while dissimilar sets tend to be separated.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from mendline.llm.shingles import SKETCH_TOKENS, TOKEN_DTYPE
from mendline.operators.frames import union_all
from mendline.operators.joins import prefilter_by_keys, skew_join
from mendline.scratch import materialize, materialize_with_metrics

_TOKENS_PER_BRANCH = 3
_PROBED_TOKENS = 48
_MAX_DEPTH = SKETCH_TOKENS // _TOKENS_PER_BRANCH


@dataclass(frozen=True)
class ForestParams:
    """Forest parameters such that two sets with the given ``similarity`` share a leaf with probability ``recall``."""

    similarity: float
    recall: float

    @property
    def branches(self) -> int:
        """The branching factor at which a pair with the target similarity is expected to share two child nodes."""
        return math.ceil(2 / self.similarity**_TOKENS_PER_BRANCH)

    @property
    def loss_per_tree(self) -> float:
        """The probability that a tree of any depth misses the pair (a branching process's extinction probability)."""
        match_prob = self.similarity**_TOKENS_PER_BRANCH
        miss_prob = 0.0
        for _ in range(_MAX_DEPTH):
            miss_prob = (1 - match_prob * (1 - miss_prob)) ** self.branches
        return miss_prob

    @property
    def trees(self) -> int:
        return (
            max(1, math.ceil(math.log(1 - self.recall, self.loss_per_tree)))
            if self.loss_per_tree
            else 1
        )

    @property
    def dense_similarity(self) -> float:
        """The mean similarity above which branching a node would fail to halve its number of pairs."""
        return (2 * self.branches) ** (-1 / _TOKENS_PER_BRANCH)


def find_leaves(
    sketches: DataFrame, forest: ForestParams, max_leaf_weight: int
) -> DataFrame:
    """Build the trees from ``(id, weight, sketch)`` rows and return ``(node, id, weight)`` for multi-member leaves.

    A node is a leaf if its total weight is at most ``max_leaf_weight``, or its members are too similar for branching
    to separate them. Nodes are classified using only aggregates, so no node is ever collected into a single task.
    """
    is_large = F.sum("weight") > max_leaf_weight
    has_multiple_members = count("*") > 1

    def classify_nodes(
        members: DataFrame, is_open: Column
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the members of leaf nodes and the members of open nodes, or None if no node is open."""
        nodes = (
            members.groupBy("node")
            .agg(when(has_multiple_members, is_open).alias("open"))
            .dropna()
        )
        members, metrics = materialize_with_metrics(
            skew_join(members, nodes, "node"), open=count_if("open")
        )
        return members.filter("not open"), (
            members.filter("open").drop("open") if metrics["open"] else None
        )

    # Nearly all sets reach a leaf at the first level, so drop the sketches before that level's shuffle.
    roots = sketches.withColumn(
        "node", explode(sequence(lit(1).cast("long"), lit(forest.trees)))
    )
    small_node_members, large_node_members = classify_nodes(
        _expand_child_nodes(roots, forest.branches).drop("sketch"), is_large
    )
    leaves, members = [small_node_members], large_node_members and _join_sketches(
        large_node_members, sketches
    )
    while members:
        can_branch = (_estimate_mean_similarity() < forest.dense_similarity) & lit(
            len(leaves) < _MAX_DEPTH
        )
        leaf_members, open_members = classify_nodes(members, is_large & can_branch)
        leaves.append(leaf_members)
        members = open_members and _expand_child_nodes(open_members, forest.branches)
    return union_all(leaf.select("node", "id", "weight") for leaf in leaves)


def _join_sketches(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add each member's ``sketch``. Sketches of other sets are filtered out map-side, before the join."""
    member_sketches = prefilter_by_keys(
        sketches.drop("weight"), materialize(members.select("id").distinct()), "id"
    )
    return members.join(member_sketches, "id")


def _expand_child_nodes(members: DataFrame, num_branches: int) -> DataFrame:
    token_indices = (
        pmod(F.hash("node", "branch", lit(seed)), SKETCH_TOKENS)
        for seed in range(_TOKENS_PER_BRANCH)
    )
    branched = members.withColumn(
        "branch", explode(sequence(lit(1), lit(num_branches)))
    )
    return branched.withColumn(
        "node", xxhash64("node", "branch", *map(_sketch_token, token_indices))
    ).drop("branch")


def _sketch_token(number: Column) -> Column:
    return substring("sketch", number * TOKEN_DTYPE.itemsize + 1, TOKEN_DTYPE.itemsize)


def _estimate_mean_similarity() -> Column:
    """Estimate a node's mean pairwise similarity. Tokens are hashed to +1 or -1, so unequal ones cancel on average."""
    signs = (
        pmod(F.hash(_sketch_token(lit(index))), 2) * 2 - 1
        for index in range(_PROBED_TOKENS)
    )
    return reduce(add, (F.pow(avg(sign), 2) for sign in signs)) / _PROBED_TOKENS
