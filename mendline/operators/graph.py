"""Find hierarchy roots and connected components in a logarithmic number of iterations."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from mendline.operators.frames import union_all
from mendline.operators.joins import prefilter_by_keys, salted_join
from mendline.scratch import materialize, materialize_with_metrics


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``(id, parent)`` node; both are null in or below a cycle.

    A node whose parent is null or unknown is a root. Uses pointer jumping: each iteration advances an unresolved
    node's pointer to its target's target, doubling the distance covered. Resolved nodes are not rewritten. Every
    iteration resolves at least one node while any with a root remain, so an iteration that resolves none leaves
    only cycles and their descendants.
    """
    known_parents = nodes.select(
        col("id").alias("parent"), lit(True).alias("has_parent")
    )
    is_root = col("has_parent").isNull()
    next_state_df = salted_join(nodes, known_parents, "parent", "left", by="id").select(
        "id",
        when(is_root, col("id")).otherwise(col("parent")).alias("target"),
        when(is_root, 0).otherwise(1).cast("long").alias("steps"),
        is_root.alias("settled"),
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        state_df, counts = materialize_with_metrics(
            next_state_df, settled=count_if("settled")
        )
        resolved_dfs.append(state_df.filter("settled"))
        unresolved_df = state_df.filter("not settled")
        all_nodes_df = union_all([*resolved_dfs, unresolved_df])
        if counts["settled"] in (0, counts["rows"]):
            break
        next_hop_df = all_nodes_df.select(
            col("id").alias("target"),
            struct("target", "steps", "settled").alias("onward"),
        )
        next_state_df = salted_join(
            unresolved_df,
            prefilter_by_keys(next_hop_df, unresolved_df, "target"),
            "target",
            by="id",
        ).select(
            "id",
            "onward.target",
            (col("steps") + col("onward.steps")).alias("steps"),
            "onward.settled",
        )
    return all_nodes_df.select(
        "id",
        when(col("settled"), col("target")).alias("root"),
        when(col("settled"), col("steps")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected ``(a, b)`` edges to the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Large-star and small-star steps alternate (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until neither changes an edge, leaving a star centred on
    each minimum node. Neighbourhoods are only ever aggregated to their minimum, and the edge count never grows.
    """
    links = edges.filter(col("a") != col("b"))
    links = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("lower")
    )
    links = materialize(links.distinct())
    star_steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_links = (
            next(star_steps)(links)
            .groupBy("node", "lower")
            .agg(bool_or("moved").alias("moved"))
        )
        links, counts = materialize_with_metrics(updated_links, moved=count_if("moved"))
        unchanged_steps = 0 if counts["moved"] else unchanged_steps + 1
    return links.select("node", col("lower").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    min_neighbours = links.groupBy(col("node").alias("lower")).agg(
        F.min("lower").alias("lowest")
    )
    return salted_join(links, min_neighbours, "lower", "left", by="node").select(
        "node",
        coalesce("lowest", "lower").alias("lower"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("node").agg(F.min("lower").alias("lowest"))
    is_moved = col("lower") != col("lowest")
    source_node = when(is_moved, col("lower")).otherwise(col("node"))
    return salted_join(links, min_neighbours, "node", by="lower").select(
        source_node.alias("node"), col("lowest").alias("lower"), is_moved.alias("moved")
    )
