"""Distributed connected components using iterative local contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from forecourt.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edges ``(a, b)`` a ``label``, the representative node of its component.

    Self-loops are ignored. In each iteration, every node is mapped to the lowest-ranked node among itself and its
    neighbours, and the edges between the contracted nodes form the next graph. Ranks are rehashed every iteration, so
    even a long chain shrinks by a constant factor. Each iteration is materialized to shared storage. High-degree
    nodes are handled by map-side aggregation and by splitting skewed join partitions.
    """
    labels_by_level = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        endpoints = array("a", "b")
        candidates_df = edges.select(explode(endpoints).alias("node"), "*").select(
            "node", explode(endpoints).alias("choice")
        )
        rank = xxhash64(lit(len(labels_by_level)), "choice")
        labels_df = materialize(
            candidates_df.groupBy("node").agg(min_by("choice", rank).alias("label"))
        )
        labels_by_level.append(labels_df)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", labels_df), "b", labels_df)
        )

    labels_df = (
        labels_by_level.pop() if labels_by_level else edges.toDF("node", "label")
    )
    for level_df in reversed(labels_by_level):
        labels_df = _relabel_nodes(level_df, "label", labels_df)
    return labels_df


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to a minimal set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[root[is_leaf]], nodes[is_leaf]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    normalized_df = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(normalized_df.distinct())


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    lookup_df = labels_df.select(
        col("node").alias(column), col("label").alias("merged")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("merged", column))
        .select(*df.columns)
    )
