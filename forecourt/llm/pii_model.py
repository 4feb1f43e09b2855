"""Gradient-boosted trees that classify PII candidates, trained on a bounded sample and compiled to SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    exists,
    expr,
    inline,
    lit,
    pmod,
    xxhash64,
)

from forecourt.llm.expressions import text_or_empty
from forecourt.llm.pii_candidates import CONTEXT_KEYWORDS, candidates

_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Split:
    """An internal tree node. Candidates whose feature is at most ``bound`` go to ``low``. Leaves are plain floats."""

    feature: int
    bound: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class Detector:
    """A tree ensemble, the Platt scaling coefficients that map its margin to log-odds, and a threshold per kind."""

    trees: list[Split | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def accepted(self, candidates_column: str) -> Column:
        """Return the candidates that meet the threshold for their kind, each with its ``probability``."""
        margin = " + ".join(_tree_to_sql(tree, "c.features") for tree in self.trees)
        probability = (
            f"1 / (1 + exp(-({self.slope:e} * ({margin}) + {self.intercept:e})))"
        )
        fields = f"c.kind, c.start, c.end, {probability} AS probability"
        scored = expr(f"transform({candidates_column}, c -> struct({fields}))")
        thresholds = create_map(
            *(lit(part) for entry in self.thresholds.items() for part in entry)
        )
        return F.filter(
            scored, lambda span: span["probability"] >= thresholds[span["kind"]]
        )


def fit_detector(
    labelled_df: DataFrame,
    max_candidates: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 5,
    learning_rate: float = 0.4,
    miss_cost: float = 2.0,
) -> Detector:
    """Train a detector on documents with a ``text`` and labelled PII ``spans`` (kind, start, end).

    Spark generates and labels the candidates, samples up to ``max_candidates``, and counts them by feature vector.
    Three quarters are used to fit the trees. The rest are held out for Platt scaling and for choosing the minimum-cost
    threshold per kind, where a false negative costs ``miss_cost`` times as much as a false positive.

    Null texts and null spans are treated as empty. Raises ``ValueError`` unless both splits contain positive and
    negative candidates.
    """
    candidates_df = labelled_df.select(
        "spans", text_or_empty("text").alias("text")
    ).select(
        "spans", xxhash64("text").alias("document"), inline(candidates(col("text")))
    )

    def matches_candidate(span: Column) -> Column:
        within_tolerance = (F.abs(span["start"] - col("start")) <= 1) & (
            F.abs(span["end"] - col("end")) <= 1
        )
        return within_tolerance & (span["kind"] == col("kind"))

    examples_df = candidates_df.select(
        (pmod("document", lit(4)) == 0).alias("held_out"),
        "kind",
        "features",
        exists("spans", matches_candidate).eqNullSafe(True).alias("label"),
        xxhash64("document", "kind", "start").alias("draw"),
    )
    sample_df = examples_df.orderBy("draw").limit(max_candidates)
    counts = sorted(
        sample_df.groupBy("held_out", "kind", "features", "label").count().collect()
    )
    training, held_out = (
        _WeightedSample([row for row in counts if row.held_out == is_held_out])
        for is_held_out in (False, True)
    )

    trees = _fit_boosted_trees(training, num_trees, max_depth, learning_rate)
    margins = sum(_predict(tree, held_out.features) for tree in trees)
    slope, intercept = _calibrate(margins, held_out)
    probabilities = _sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _min_cost_threshold(probabilities, held_out, kind, miss_cost)
        for kind in CONTEXT_KEYWORDS
    }
    return Detector(trees, slope, intercept, thresholds)


class _WeightedSample:
    """Distinct labelled feature vectors, weighted by occurrence count."""

    def __init__(self, rows: Sequence[Row]):
        if len({row.label for row in rows}) < 2:
            raise ValueError(
                "The labelled documents give too few true or false candidates"
            )
        self.kinds, self.features, self.labels, self.weights = (
            np.array([row[name] for row in rows])
            for name in ("kind", "features", "label", "count")
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return the gain (loss reduction) of a leaf with the given gradient and Hessian sums."""
    return gradient**2 / (hessian + _L2_PENALTY)


def _fit_boosted_trees(
    sample: _WeightedSample, num_trees: int, max_depth: int, learning_rate: float
) -> list[Split | float]:
    """Fit trees by Newton boosting on the logistic loss."""
    bounds, bins = zip(
        *(np.unique(column, return_inverse=True) for column in sample.features.T)
    )
    margins, trees = np.zeros(len(sample.labels)), []

    def build_tree(rows: np.ndarray, remaining_depth: int) -> Split | float:
        node_grad = neg_gradient[rows]
        node_hess = hessian[rows]
        best_gain = _leaf_gain(node_grad.sum(), node_hess.sum()) + _MIN_GAIN
        best_split = None
        for feature in range(len(bins) if remaining_depth else 0):
            cum_grad, cum_hess = (
                np.bincount(bins[feature][rows], weights).cumsum()
                for weights in (node_grad, node_hess)
            )
            gains = _leaf_gain(cum_grad, cum_hess) + _leaf_gain(
                cum_grad[-1] - cum_grad, cum_hess[-1] - cum_hess
            )
            if gains.max() > best_gain:
                best_gain = gains.max()
                best_split = (feature, gains.argmax())
        if best_split is None:
            return float(
                learning_rate * node_grad.sum() / (node_hess.sum() + _L2_PENALTY)
            )
        feature, split_bin = best_split
        is_low = bins[feature][rows] <= split_bin
        return Split(
            feature,
            int(bounds[feature][split_bin]),
            build_tree(rows[is_low], remaining_depth - 1),
            build_tree(rows[~is_low], remaining_depth - 1),
        )

    for _ in range(num_trees):
        probabilities = _sigmoid(margins)
        neg_gradient = sample.weights * (sample.labels - probabilities)
        hessian = sample.weights * probabilities * (1 - probabilities)
        trees.append(build_tree(np.arange(len(margins)), max_depth))
        margins += _predict(trees[-1], sample.features)
    return trees


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.bound
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree:e}"
    low = _tree_to_sql(tree.low, features)
    high = _tree_to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.bound}, {low}, {high})"


def _calibrate(margins: np.ndarray, sample: _WeightedSample) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins. Label smoothing keeps it finite under perfect separation."""
    n_positive = sample.weights[sample.labels].sum()
    n_negative = sample.weights[~sample.labels].sum()
    targets = np.where(
        sample.labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(coefficients @ design)
        hessian = (design * sample.weights * fitted * (1 - fitted)) @ design.T
        step = np.linalg.pinv(hessian) @ design @ (sample.weights * (targets - fitted))
        coefficients += step
        if np.abs(step).max() < 1e-8:
            return float(coefficients[0]), float(coefficients[1])
    raise ArithmeticError("The calibration did not converge")


def _min_cost_threshold(
    probabilities: np.ndarray, sample: _WeightedSample, kind: str, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the optimum for perfectly calibrated scores."""
    error_costs = (
        sample.weights * (sample.kinds == kind) * np.where(sample.labels, miss_cost, 1)
    )

    def cost(threshold: float) -> tuple[float, float]:
        return error_costs[(probabilities >= threshold) != sample.labels].sum(), abs(
            threshold - 1 / (1 + miss_cost)
        )

    return min((step / 20 for step in range(2, 19)), key=cost)
