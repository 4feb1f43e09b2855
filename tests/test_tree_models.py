"""Test random forest and gradient-boosted tree internals on small inputs, and held-out accuracy on listings."""

import math
from dataclasses import astuple
from itertools import combinations, product
from statistics import fmean, pstdev

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col
from forecourt.ml import blocks
from forecourt.ml.importance import with_permuted_columns
from forecourt.ml.model import prepare_training_data
from forecourt.ml.preprocessing import FeatureSpec
from forecourt.ml.shapley import leaf_shapley_values
from forecourt.plans import training
from forecourt.queries import models, streams
from forecourt.queries.shared_sql import TRAIN_ROWS
from tests.helpers import (
    assert_tables_equal,
    make_df,
    run_sql,
    sql_rows,
    sql_value,
    median_relative_error,
)

SPEC = FeatureSpec(["make"], ["age", "noise"], "price")
SCHEMA = "record_id long, make string, age double, noise double, price double"
PASSTHROUGH_COLUMNS = "record_id, make, model, year, kilometres, price"


@pytest.fixture(scope="module")
def cars(spark):
    rng = np.random.default_rng(5)
    base_prices = {"Arden": 20.0, "Borva": 35.0, "Cirrus": 200.0, "": 15.0, None: 15.0}
    makes = list(base_prices)
    rows = [
        (
            i,
            makes[i % 5],
            float(i % 7),
            None if i % 11 == 0 else rng.normal(),
            base_prices[makes[i % 5]] * 0.9 ** (i % 7),
        )
        for i in range(200)
    ]
    return make_df(spark, SCHEMA, rows)


def r_squared(rows):
    return (
        1
        - fmean((row.price - row.prediction) ** 2 for row in rows)
        / pstdev(row.price for row in rows) ** 2
    )


def assert_within_train_prices(data_dir, rows):
    (price_range,) = sql_rows(
        data_dir, f"SELECT min(price) AS low, max(price) AS high FROM {TRAIN_ROWS}"
    )
    assert all(
        price_range["low"] <= row.prediction <= price_range["high"] for row in rows
    )


@pytest.mark.parametrize("vector", ["level_vector", "position_vector"])
def test_single_row_category_does_not_leak_target(spark, cars, vector):
    singletons_df = make_df(
        spark, SCHEMA, [(900, "Dear", 1.0, 0.0, 9000.0), (901, "Cheap", 1.0, 0.0, 1.0)]
    )
    swapped_df = singletons_df.withColumn("price", 9001 - col("price"))
    vectors = [
        getattr(prepare_training_data(cars.union(df), SPEC)[1], vector)
        for df in (singletons_df, swapped_df)
    ]
    for features, swapped_features in singletons_df.select(vectors).collect():
        assert features == pytest.approx(swapped_features)


@pytest.mark.parametrize("counters", [0, 2**22], ids=["single inputs", "paired inputs"])
def test_histograms_are_exact_without_per_row_tree_traversal(monkeypatch, counters):
    rng = np.random.default_rng(3)
    bin_counts = [300, 2, 9, 1, 17]
    layout = blocks.BinLayout([np.arange(float(num_bins)) for num_bins in bin_counts])
    features = rng.integers(0, bin_counts, (1001, 5))
    residual = rng.integers(-99, 99, 1001).astype(float)
    bin_ids = features + layout.firsts[:-1]
    split_bins = rng.integers(280, sum(bin_counts), 16)
    tree = blocks.Tree(layout.input[split_bins], split_bins, np.zeros(32), np.zeros(32))
    expected = np.zeros((2, 16, sum(bin_counts)))
    for leaf, row_bins, row_residual in zip(
        tree.route(bin_ids) - 16, bin_ids, residual
    ):
        expected[:, leaf, row_bins] += [[1], [row_residual]]

    monkeypatch.delattr(blocks.Tree, "route")
    monkeypatch.setattr(blocks, "_MAX_PAIRED_COUNTERS", counters)
    batch = pa.record_batch(
        {"inputs": blocks.as_arrays(features.astype(float)), "residual": residual}
    )
    (actual,) = blocks.tally(
        layout,
        [[tree]],
        [5],
        expected.shape,
        blocks.pack_blocks(layout, 1, [batch[:400], batch[400:]]),
    )
    np.testing.assert_equal(
        blocks.decoded(actual["tally"][0].as_py(), expected.shape), expected
    )


def test_permutation_uses_each_row_exactly_once(spark):
    pairs = (
        with_permuted_columns(spark.range(1000), ["id"], "id", seed=1, ring=50)
        .select("id", "donor.id")
        .collect()
    )
    original_ids, permuted_ids = zip(*pairs)
    assert sorted(permuted_ids) == list(range(1000))
    assert abs(np.corrcoef(original_ids, permuted_ids)[0, 1]) < 0.1


def brute_force_shapley_values(value_fn, num_players):
    values = np.zeros(num_players)
    for player in range(num_players):
        others = [other for other in range(num_players) if other != player]
        for size in range(num_players):
            for coalition in combinations(others, size):
                marginal_contribution = value_fn({*coalition, player}) - value_fn(
                    set(coalition)
                )
                values[player] += marginal_contribution / (
                    num_players * math.comb(num_players - 1, size)
                )
    return values


@pytest.mark.parametrize("players", [1, 2, 5])
def test_leaf_shapley_values_match_brute_force(players):
    cover_fractions = np.random.default_rng(players).uniform(0.01, 1, players)
    shapley_table = leaf_shapley_values(cover_fractions)
    for bitmask in range(2**players):

        def coalition_value(coalition, bitmask=bitmask):
            return math.prod(
                (bitmask >> i) & 1 if i in coalition else cover_fractions[i]
                for i in range(players)
            )

        np.testing.assert_allclose(
            shapley_table[:, bitmask],
            brute_force_shapley_values(coalition_value, players),
            atol=1e-12,
        )


def test_explanations_sum_to_prediction(spark, small_dir):
    rows = models.explain_predictions(spark, small_dir).collect()
    assert len(rows) == sql_value(
        small_dir, "SELECT count(DISTINCT record_id) FROM pricing_requests"
    )
    assert all(
        len(row) == 16 and sum(row[2:]) == pytest.approx(row.prediction, rel=1e-9)
        for row in rows
    )


def test_forest_predicts_test_set_prices(spark, medium_dir):
    scored_df = models.train_and_score_forest(spark, medium_dir)
    expected = run_sql(
        medium_dir,
        f"SELECT {PASSTHROUGH_COLUMNS} FROM listing_features WHERE split = 'test'",
    )
    assert_tables_equal(scored_df.select(expected.column_names).toArrow(), expected)
    rows = scored_df.collect()
    assert r_squared(rows) > 0.9
    assert_within_train_prices(medium_dir, rows)
    assert {(row.prediction_timestamp, row.model_version) for row in rows} == {
        (rows[0].prediction_timestamp, "v1.0")
    }


def test_exported_trees_predict_test_set_prices(spark, medium_dir):
    nodes = {
        (node.tree, node.node): node
        for node in models.export_forest_trees(spark, medium_dir).collect()
    }
    assert {tree_id for tree_id, _ in nodes} == set(range(1, 101))
    assert {
        node.threshold
        for node in nodes.values()
        if node.feature and node.feature.startswith("make=")
    } == {0.5}

    def predict(features, tree_id, node_id=1):
        _, _, feature, threshold, estimate = nodes[tree_id, node_id]
        return (
            predict(
                features, tree_id, 2 * node_id + (features.get(feature, 0) > threshold)
            )
            if feature
            else estimate
        )

    finite_filter = " AND ".join(
        f"isfinite({name}::DOUBLE)" for name in training.PRICE_FEATURE_SPEC.numeric
    )
    predictions = []
    for row in sql_rows(
        medium_dir,
        f"SELECT * FROM listing_features WHERE split = 'test' AND {finite_filter}",
    ):
        features = row | {
            f"{name}={row[name] or 'Unknown'}": 1
            for name in training.PRICE_FEATURE_SPEC.categorical
        }
        predictions.append(
            Row(
                price=row["price"],
                prediction=fmean(
                    predict(features, tree_id) for tree_id in range(1, 101)
                ),
            )
        )
    assert r_squared(predictions) > 0.7


def test_batch_and_streaming_predictions_match(spark, medium_dir):
    batch_df = models.batch_predict_table(spark, medium_dir)
    expected = run_sql(
        medium_dir, f"SELECT {PASSTHROUGH_COLUMNS} FROM pricing_requests"
    )
    assert_tables_equal(batch_df.select(expected.column_names).toArrow(), expected)
    assert median_relative_error(batch_df.collect()) < 0.25
    assert_within_train_prices(medium_dir, batch_df.collect())
    streamed_df = streams.stream_price_requests(spark, medium_dir)
    common_columns = ["record_id", "price", "prediction", "model_version"]
    assert_tables_equal(
        streamed_df.select(common_columns).toArrow(),
        batch_df.select(common_columns).distinct().toArrow(),
    )


def test_boosted_trees_predict_test_set_prices(spark, medium_dir):
    rows = models.boosted_price_model(spark, medium_dir).collect()
    assert len(rows) == sql_value(
        medium_dir, "SELECT count(*) FROM listing_features WHERE split = 'test'"
    )
    assert r_squared(rows) > 0.95 and median_relative_error(rows) < 0.1


def test_boosting_rmse_decreases_from_mean_baseline(spark, medium_dir):
    curve = models.boosting_error_curve(spark, medium_dir).orderBy("trees").collect()
    baseline_rmse = sql_value(
        medium_dir,
        "SELECT stddev_pop(price) FROM listing_features WHERE split = 'train'",
    )
    assert [point.trees for point in curve] == list(range(51))
    assert curve[0].train_rmse == pytest.approx(baseline_rmse, rel=1e-9)
    assert all(
        later.train_rmse <= earlier.train_rmse
        for earlier, later in zip(curve, curve[1:])
    )
    assert curve[50].test_rmse < curve[0].test_rmse / 2
    assert [point for point in curve if point.is_best] == [
        min(curve, key=lambda point: point.test_rmse)
    ]


def test_prediction_intervals_reach_expected_coverage_on_unseen_vehicles(
    spark, medium_dir
):
    rows = models.price_intervals(spark, medium_dir).collect()
    assert len(rows) == sql_value(
        medium_dir, "SELECT count(DISTINCT record_id) FROM pricing_requests"
    )
    assert all(row.low < row.prediction < row.high for row in rows)
    assert (
        0.88
        < fmean(
            row.low <= row.price <= row.high
            for row in rows
            if row.price and row.price > 0
        )
        < 0.92
    )


def test_feature_importance_ranks_make_and_age_above_transmission_and_drivetrain(
    spark, medium_dir
):
    importances = {
        row.feature: row
        for row in models.feature_importance(spark, medium_dir).collect()
    }
    assert sorted(row.place for row in importances.values()) == list(range(1, 14))
    assert len({row.base_rmse for row in importances.values()}) == 1
    for name in ("make", "vehicle_age"):
        assert importances[name].rmse_increase > 0
        assert importances[name].place < min(
            importances["transmission"].place, importances["drivetrain"].place
        )


def test_hyperparameter_grids_contain_every_combination():
    expected_forest_grid = list(product((50, 100, 200), (5, 10, 15), (1, 5)))
    assert [
        astuple(params)[:3] for params in training.FOREST_GRID
    ] == expected_forest_grid
    expected_boosting_grid = list(product((50, 100, 200), (3, 5, 7), (0.05, 0.1, 0.2)))
    assert [
        astuple(params)[:3] for params in training.BOOSTING_GRID
    ] == expected_boosting_grid


def test_growing_trees_share_data_passes_and_keep_histograms_exact(monkeypatch):
    rng = np.random.default_rng(5)
    bin_counts = [30, 2, 9, 17]
    num_rows = 40_000
    layout = blocks.BinLayout([np.arange(float(num_bins)) for num_bins in bin_counts])
    features = rng.integers(0, bin_counts, (num_rows, 4))
    residual = rng.integers(-99, 99, num_rows).astype(float)
    batch = pa.record_batch(
        {"inputs": blocks.as_arrays(features.astype(float)), "residual": residual}
    )
    bin_ids = features + layout.firsts[:-1]
    trees = []
    expected = []
    for num_leaves in (16, 8, 4, 2, 1):
        split_bins = rng.integers(0, sum(bin_counts), num_leaves)
        node_values = rng.integers(-9, 9, 2 * num_leaves).astype(float)
        trees.append(
            blocks.Tree(
                layout.input[split_bins],
                split_bins,
                node_values,
                np.zeros(2 * num_leaves),
            )
        )
        node_ids = trees[-1].route(bin_ids)
        histograms = np.zeros((2, num_leaves, sum(bin_counts)))
        for histogram, weights in zip(histograms, (1, residual[:, None])):
            np.add.at(histogram, (node_ids[:, None] - num_leaves, bin_ids), weights)
        expected.append(histograms)
        residual = residual - node_values[node_ids]
    expected = np.hstack(expected[1:])
    original_add = blocks.FeatureGrouping.add
    passes = []

    def spy_add(grouping, *args):
        passes.extend(grouping.groups)
        original_add(grouping, *args)

    monkeypatch.setattr(blocks.FeatureGrouping, "add", spy_add)
    (actual,) = blocks.tally(
        layout, [trees], [4], expected.shape, blocks.pack_blocks(layout, 1, [batch])
    )
    np.testing.assert_equal(
        blocks.decoded(actual["tally"][0].as_py(), expected.shape), expected
    )
    assert len(passes) <= len(bin_counts)


def test_merge_compacts_small_blocks_for_boosting():
    layout = blocks.BinLayout([np.arange(9.0)] * 2)
    features = np.random.default_rng(6).random((50, 2)) * 9
    batch = pa.record_batch(
        {"inputs": blocks.as_arrays(features), "residual": np.arange(50.0)}
    )
    small_blocks = [
        block
        for start in range(0, 50, 10)
        for block in blocks.pack_blocks(layout, 2, [batch.slice(start, 10)])
    ]
    assert list(blocks.merge(layout, 2, small_blocks)) == list(
        blocks.pack_blocks(layout, 2, [batch])
    )
