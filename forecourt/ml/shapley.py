"""Exact path-dependent TreeSHAP values for boosted trees (Lundberg et al., 2020).

When a feature is excluded from a coalition, both branches of its splits are weighted by their share of the training
rows. Each leaf then defines a small cooperative game over the features on its path, whose Shapley values depend only
on which path conditions a row satisfies. These values are precomputed, so explaining a row takes one lookup per leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from forecourt.ml.blocks import Tree, as_arrays, as_matrix
from forecourt.ml.boosting import Boosting
from forecourt.ml.model import Model

MAX_TABLE_BYTES = 2**29

# Maps each feature on a leaf's path to its required interval (low, high] and the fraction of training rows that
# followed its splits (the cover fraction).
Path = dict[int, tuple[float, float, float]]


def _iter_leaves(tree: Tree, node: int, path: Path) -> Iterator[tuple[float, Path]]:
    """Yield the value and path of each leaf under ``node``, skipping leaves with no training rows."""
    if node >= tree.leaves:
        yield tree.value[node], path
    elif not tree.rows[2 * node + 1]:
        yield from _iter_leaves(tree, 2 * node, path)
    else:
        feature = int(tree.input[node])
        threshold = tree.cut[node]
        low, high, cover = path.get(feature, (-math.inf, math.inf, 1.0))
        for child, interval in (
            (2 * node, (low, min(high, threshold))),
            (2 * node + 1, (max(low, threshold), high)),
        ):
            yield from _iter_leaves(
                tree,
                child,
                {
                    **path,
                    feature: (*interval, cover * tree.rows[child] / tree.rows[node]),
                },
            )


@cache
def _quadrature(players: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(players // 2 + 1)
    return (points[:, None, None] + 1) / 2, weights[:, None, None] / 2


def leaf_shapley_values(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute Shapley values for a leaf of value 1, indexed by feature and by bitmask of satisfied conditions.

    The leaf's weight is a product with one factor per feature: its cover fraction if excluded, and 0 or 1 if included.
    Each Shapley value is then the integral of a polynomial (Owen, 1972), which Gaussian quadrature evaluates exactly.
    """
    num_features = len(cover_fractions)
    satisfied = (np.arange(2**num_features) >> np.arange(num_features)[:, None]) & 1
    delta = satisfied - cover_fractions[:, None]
    points, weights = _quadrature(num_features)
    factors = cover_fractions[:, None] + points * delta
    return delta * (weights * factors.prod(axis=1, keepdims=True) / factors).sum(axis=0)


def explain(model: Model, df: DataFrame) -> DataFrame:
    """Add ``prediction``, ``base_value`` and an ``<input>_contribution`` column for each input feature.

    The base value and the contributions sum to the prediction.
    """
    if not isinstance(model.learner, Boosting):
        raise TypeError("Only boosted trees can be explained")
    spark = df.sparkSession
    feature_names = model.spec.inputs
    max_path_features = min(model.learner.depth, len(feature_names))
    if (
        8
        * model.learner.trees
        * 2**model.learner.depth
        * max_path_features
        * 2**max_path_features
        > MAX_TABLE_BYTES
    ):
        raise ValueError(
            "The model has too many or too deep trees to broadcast its explanation tables"
        )

    base_value = model.preprocessor.target.mean
    lookup_tables = []
    for value, path in (
        leaf for tree in model.fitted for leaf in _iter_leaves(tree, 1, {})
    ):
        base_value += value * math.prod(cover for _, _, cover in path.values())
        if path:
            low, high, cover_fractions = np.array(list(path.values())).T
            lookup_tables.append(
                (
                    list(path),
                    low[:, None],
                    high[:, None],
                    value * leaf_shapley_values(cover_fractions),
                )
            )
    broadcast_tables = spark.sparkContext.broadcast(lookup_tables)

    @arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(as_matrix(features).T)
        totals = np.zeros_like(values)
        bits = (1 << np.arange(len(values), dtype=np.uint16))[:, None]
        for path_features, low, high, table in broadcast_tables.value:
            path_values = values[path_features]
            bitmask = (
                ((low < path_values) & (path_values <= high))
                * bits[: len(path_features)]
            ).sum(axis=0, dtype=np.uint16)
            totals[path_features] += table.take(bitmask, axis=1)
        return as_arrays(totals.T)

    predictions_df = model.transform(df)
    return predictions_df.withColumn(
        "_parts", compute_contributions(model.preprocessor.level_vector)
    ).select(
        predictions_df["*"],
        lit(float(base_value)).alias("base_value"),
        *[
            col("_parts")[i].alias(f"{name}_contribution")
            for i, name in enumerate(feature_names)
        ],
    )
