"""Connected components by graph contraction, which needs very few shuffles when most edges already form stars."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, min_by, xxhash64

from mendline.llm.arrays import mix64
from mendline.operators.joins import salted_join, skew_join
from mendline.scratch import materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``bigint`` ``node`` of the undirected ``(a, b)`` edges with the smallest node in its ``component``."""
    node_roots = _find_roots(edges)
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return skew_join(node_roots, component_ids, "root").select("node", "component")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Assign the same ``root`` to all nodes of a component.

    Union-find runs map-side on each batch of edges. A node assigned multiple roots connects them, and that much
    smaller graph is solved recursively. A node has at most one row per batch, regardless of its degree. Roots are
    chosen by hash, so that even a long chain shrinks by a fraction of its nodes at each level.
    """
    local_roots = edges.select("a", "b").mapInArrow(
        _union_find_batches, "node long, root long"
    )
    chosen_roots = local_roots.withColumn(
        "chosen", min_by("root", xxhash64("root")).over(Window.partitionBy("node"))
    )
    is_conflict = col("root") != col("chosen")
    chosen_roots, metrics = materialize_with_metrics(
        chosen_roots.distinct(), disagreements=count_if(is_conflict)
    )
    node_roots = chosen_roots.filter(~is_conflict).drop("chosen")
    if not metrics["disagreements"]:
        return node_roots
    root_edges = chosen_roots.filter(is_conflict).select(
        col("root").alias("a"), col("chosen").alias("b")
    )
    merged = salted_join(
        node_roots,
        _find_roots(root_edges).toDF("root", "merged"),
        "root",
        "left",
        by="node",
    )
    return merged.select("node", coalesce("merged", "root").alias("root"))


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find per batch: attach higher roots to lower ones and compress paths until no edge spans two trees."""
    for batch in batches:
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        _, first_indices, dense_ids = np.unique(
            mix64(endpoints.view(np.uint64)), return_index=True, return_inverse=True
        )
        (a, b), root = dense_ids.reshape(2, -1), np.arange(len(first_indices))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints[first_indices], "root": endpoints[first_indices[root]]}
        )
