"""Export a random forest as a table of readable decision rules, and predict vehicle prices from that table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    count_if,
    lit,
)

from forecourt.functions.missing import category
from forecourt.ml import branches
from forecourt.ml.forest import Forest
from forecourt.ml.model import Model, fit_model
from forecourt.ml.preprocessing import FeatureSpec
from forecourt.plans.training import ONE_HOT_FOREST, PRICE_FEATURE_SPEC, store_model
from forecourt.sources.warehouse import Warehouse

FOREST_NODES_TABLE = "forest_nodes"


def predict_from_rules(
    vehicles: DataFrame, nodes: DataFrame, model: Model
) -> DataFrame:
    """Return ``rule_price`` per key: the mean estimate of the leaves reached, or null if a required node is missing.

    The nodes are broadcast, like the model itself: their size is bounded by the hyperparameters, regardless of the
    number of vehicles. ``model`` supplies only the feature spec, the forest dimensions and the numeric imputation.
    """
    spec, forest = model.spec, model.learner
    indicators = array(
        *(concat(lit(f"{name}="), category(name)) for name in spec.categorical)
    )
    numeric_features = array(*model.preprocessor.filled_numbers.values())
    broadcast_trees = vehicles.sparkSession.sparkContext.broadcast(
        _build_tree_arrays(nodes, spec, forest.trees)
    )
    traverse_trees = partial(branches.votes_by_rules, forest.depth)

    @arrow_udf("double")
    def predict_price(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return traverse_trees(*broadcast_trees.value, batches)

    rule_price = predict_price(
        numeric_features.cast("array<double>"), indicators.cast("array<string>")
    ).alias("rule_price")
    return (
        vehicles.select(spec.key, rule_price)
        .groupBy(spec.key)
        .agg(avg("rule_price").alias("rule_price"))
    )


def _build_tree_arrays(
    nodes: DataFrame, spec: FeatureSpec, num_trees: int
) -> tuple[list[str], np.ndarray, tuple]:
    """Return the split feature names, root indices and node arrays. The last node is a sentinel for missing nodes."""
    nodes_pdf = (
        nodes.toArrow()
        .sort_by([("tree", "ascending"), ("node", "ascending")])
        .to_pandas()
    )
    tree_ids, node_ids = (
        np.append(nodes_pdf[name], 0).astype(np.int64) for name in ("tree", "node")
    )
    threshold, estimate = (
        np.append(nodes_pdf[name], np.nan) for name in ("threshold", "estimate")
    )
    codes, feature_names = nodes_pdf["feature"].factorize()
    feature_codes = np.append(codes, -1)
    node_keys = pd.Index(tree_ids << 32 | node_ids)

    def get_node_indices(
        tree_ids: np.ndarray, node_ids: np.ndarray | int
    ) -> np.ndarray:
        return node_keys.get_indexer(tree_ids << 32 | node_ids) % len(node_keys)

    def get_column_index(feature: str) -> int:
        if feature in spec.numeric:
            return spec.numeric.index(feature)
        return len(spec.numeric) + [
            feature.startswith(f"{name}=") for name in spec.categorical
        ].index(True)

    column_indices = np.array([*map(get_column_index, feature_names), 0])[feature_codes]
    # A one-hot indicator is 1 only when the vehicle's category code equals the indicator's code.
    is_indicator = column_indices >= len(spec.numeric)
    lower_bounds = np.where(
        is_indicator,
        np.select([threshold < 0, threshold < 1], [-np.inf, feature_codes - 1], np.inf),
        threshold,
    )
    upper_bounds = np.where(is_indicator & (threshold >= 0), feature_codes, np.inf)
    children = [
        get_node_indices(
            tree_ids, np.where(feature_codes < 0, node_ids, 2 * node_ids + offset)
        )
        for offset in (0, 1)
    ]
    rules = branches.Rules(
        column_indices, lower_bounds, upper_bounds, np.stack(children, axis=1), estimate
    )
    # Use a plain tuple: broadcast values are pickled with class references, and executors may not have this package.
    return (
        feature_names.tolist(),
        get_node_indices(np.arange(1, num_trees + 1), 1),
        tuple(rules),
    )


def export_forest(
    warehouse: Warehouse,
    train: DataFrame,
    test: DataFrame,
    forest: Forest = ONE_HOT_FOREST,
) -> dict:
    """Fit and save a forest on one-hot encoded features, and overwrite the nodes table with its trees.

    The stored table must reproduce the model's prediction for every test row. The report includes the model path.
    """
    model = fit_model(forest, train, PRICE_FEATURE_SPEC)
    node_count = warehouse.replace(
        FOREST_NODES_TABLE,
        forest.rules(warehouse.spark, model.fitted, model.preprocessor),
    )
    comparison = model.transform(test).join(
        predict_from_rules(test, warehouse.read(FOREST_NODES_TABLE), model),
        model.spec.key,
        "left",
    )
    is_match = F.abs(col("rule_price") - col("prediction")) <= 1e-9 * F.abs(
        "prediction"
    )
    checked_count, match_count = comparison.agg(count("*"), count_if(is_match)).first()
    if match_count < checked_count:
        raise RuntimeError(
            f"The stored nodes price {checked_count - match_count:,} rows differently from the model"
        )
    summary = {
        "nodes": node_count,
        "rows_checked": checked_count,
        "storage": store_model(warehouse, model),
    }
    return warehouse.report("forest_export", summary)
