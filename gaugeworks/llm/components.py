"""Connected components of a graph stored as an edge list of 64-bit node IDs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from gaugeworks.operators.joins import lookup_join, estimate_hash_table_bytes
from gaugeworks.workspace import checkpoint, checkpoint_with_metrics

Pairs = tuple[np.ndarray, np.ndarray]

_PAIR_BATCH_SIZE = 2**20


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the smallest ID in its component.

    Root nodes are omitted from the output. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond"), which
    takes a roughly logarithmic number of iterations. The steps use only min aggregations and lookup
    joins, so the edges of a high-degree node are never collected in a single task.
    """
    child = col("child")
    parent = col("parent")
    min_neighbor = col("least")
    edges = input_edges.select(
        greatest("a", "b").alias("child"), least("a", "b").alias("parent")
    )
    edges = edges.filter(child != parent)
    while True:
        edges = checkpoint(edges.distinct())
        adjacency = edges.union(edges.select(parent, child)).toDF("node", "other")
        nodes = adjacency.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("links")
        )
        nodes = nodes.filter(min_neighbor < col("node"))
        nodes, metrics = checkpoint_with_metrics(
            nodes,
            unsettled=count_if(col("links") > 1),
            size=estimate_hash_table_bytes(nodes),
        )
        if not metrics["unsettled"]:
            return nodes.select("node", min_neighbor.alias("root"))

        parent_lookup = nodes.select(col("node").alias("parent"), min_neighbor)
        edges = lookup_join(
            edges, parent_lookup, ["parent"], lookup_bytes=metrics["size"]
        )
        edges = edges.select(child, coalesce(min_neighbor, parent).alias("parent"))
        min_parents = edges.groupBy(child).agg(F.min(parent).alias("least"))
        edges = lookup_join(edges, min_parents, ["child"])
        new_child = when(parent == min_neighbor, child).otherwise(parent)
        edges = edges.select(new_child.alias("child"), min_neighbor.alias("parent"))


def link_groups(
    groups: DataFrame, verify: Callable[[pa.ListArray], Iterator[Pairs]]
) -> DataFrame:
    """Return edges ``(a, b)`` connecting the pairs that ``verify`` finds in each ``members`` list.

    Each task emits a spanning forest of its pairs, so it writes fewer edges than it reads members.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            pair_count = 0
            for pairs in verify(batch["members"]):
                pending.append(pairs)
                pair_count += len(pairs[0])
                if pair_count > _PAIR_BATCH_SIZE:
                    pending = [_spanning_forest(pending)]
                    pair_count = 0
            yield pa.record_batch(list(_spanning_forest(pending)), names=["a", "b"])

    return groups.select("members").mapInArrow(build_edges, "a bigint, b bigint")


def _spanning_forest(pairs: list[Pairs]) -> Pairs:
    """Return an edge from each non-root node to the smallest node in its component."""
    endpoints = np.concatenate([side for sides in zip(*pairs) for side in sides])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, len(endpoints) // 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]
