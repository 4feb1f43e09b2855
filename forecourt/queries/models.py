"""Queries for training, tuning, applying and explaining price models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.concurrency import run_concurrently, map_concurrently
from forecourt.functions.aggregates import regression_metrics
from forecourt.ml.boosting import staged_rmse
from forecourt.ml.evaluation import mark_best
from forecourt.ml.importance import permutation_importance
from forecourt.ml.intervals import with_prediction_interval
from forecourt.ml.linear import Linear, fit_together
from forecourt.ml.model import Learner, fit_model, prepare_training_data
from forecourt.ml.shapley import explain
from forecourt.ml.tuning import cross_validate
from forecourt.operators.reshaping import explode_rows
from forecourt.operators.sampling import partition_by_split, train_test_split
from forecourt.plans import history, rules, scoring, training
from forecourt.plans.gold import build_gold
from forecourt.plans.silver import build_silver
from forecourt.plans.training import (
    BEST_BOOSTING,
    PRICE_FEATURE_SPEC,
    RIDGE_GRID,
    SCORING_FOREST,
)
from forecourt.queries.inputs import (
    SETTINGS,
    load_bronze_listings,
    load_distinct_requests,
    extract_csv_exports,
    load_gold_listings,
    listing_history,
    load_train_test,
    load_train_listings,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import create_small_dataframe, table_path
from forecourt.sources.warehouse import Warehouse
from forecourt.vehicles import PREDICTIONS_TABLE, TRAIN_TABLE

LASSO_PENALTY = 100.0
INTERVAL_COVERAGE = 0.9
# Boundaries between age bands. Older vehicles are harder to price.
AGE_BANDS = (5, 10)
POLYNOMIAL_INPUTS = ("kilometres", "vehicle_age", "engine_displacement")


def _predict_test_set(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    train, test = load_train_test(spark, data_dir)
    scoring.assess(warehouse, fit_model(learner, train, PRICE_FEATURE_SPEC), test)
    return warehouse.read(PREDICTIONS_TABLE).select("record_id", "price", "prediction")


def linear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices with the least-squares baseline."""
    return _predict_test_set(spark, data_dir, Linear())


def log_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices with a linear model fitted on log price to reduce skew."""
    return _predict_test_set(spark, data_dir, Linear(log_target=True))


def boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices with gradient-boosted trees."""
    return _predict_test_set(spark, data_dir, BEST_BOOSTING)


def polynomial_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear models with and without degree-2 polynomial features of odometer, age and engine size."""
    gold = load_gold_listings(spark, data_dir)
    train, preprocessor = prepare_training_data(
        partition_by_split(gold)[0], PRICE_FEATURE_SPEC
    )
    learners = {1: Linear(), 2: Linear(quadratic=POLYNOMIAL_INPUTS)}
    train_price, test_price = (
        when(col("split") == split, col("price")) for split in ("train", "test")
    )
    metrics = []
    for degree, fitted in zip(
        learners, fit_together(list(learners.values()), train, preprocessor)
    ):
        prediction_col = f"degree_{degree}"
        gold = (
            learners[degree]
            .predict(fitted, gold, preprocessor)
            .withColumnRenamed("prediction", prediction_col)
        )
        train_rmse = regression_metrics(train_price, prediction_col)["rmse"]
        metrics.append(
            {
                "degree": degree,
                "train_rmse": train_rmse,
                **regression_metrics(test_price, prediction_col),
            }
        )
    return gold.agg(explode_rows(metrics))


def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso model and return its coefficients, marking features with non-zero coefficients as selected."""
    model = fit_model(
        Linear(lasso=LASSO_PENALTY),
        load_train_listings(spark, data_dir),
        PRICE_FEATURE_SPEC,
    )
    weights = dict(
        zip(
            model.learner.term_names(model.preprocessor),
            model.fitted.weights,
            strict=True,
        )
    )
    coefficients = weights | {"intercept": model.fitted.intercept}
    rows = (
        {"feature": name, "coefficient": value, "selected": value != 0}
        for name, value in coefficients.items()
    )
    return create_small_dataframe(
        spark, rows, "feature string, coefficient double, selected boolean"
    )


def ridge_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation and test RMSE for each ridge penalty."""
    train, test = load_train_test(spark, data_dir)

    def compute_test_rmse() -> list[float | None]:
        prepared_train, preprocessor = prepare_training_data(train, PRICE_FEATURE_SPEC)
        return Linear.held_out_rmse(RIDGE_GRID, prepared_train, test, preprocessor)

    scores, test_rmse = run_concurrently(
        spark,
        lambda: cross_validate(RIDGE_GRID, train, PRICE_FEATURE_SPEC),
        compute_test_rmse,
    )
    rows = (
        {**row, "penalty": row["ridge"], "test_rmse": rmse}
        for row, rmse in zip(scores.rows(), test_rmse)
    )
    return create_small_dataframe(
        spark, rows, "penalty double, cv_rmse double, test_rmse double, is_best boolean"
    )


def _run_grid_search(
    spark: SparkSession, data_dir: str, grid: Sequence[Learner], param_schema: str
) -> DataFrame:
    _, scores = training.tune_model(
        Warehouse.scratch(spark), grid, load_train_listings(spark, data_dir)
    )
    return create_small_dataframe(
        spark,
        scores.rows(),
        f"{param_schema}, fold_rmse array<double>, cv_rmse double, is_best boolean",
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the random forest, and return the cross-validation RMSE for each parameter combination."""
    return _run_grid_search(
        spark, data_dir, training.FOREST_GRID, "trees int, depth int, min_leaf int"
    )


def boosting_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the boosted trees, and return the cross-validation RMSE for each parameter combination."""
    return _run_grid_search(
        spark, data_dir, training.BOOSTING_GRID, "trees int, depth int, rate double"
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test RMSE after each boosting iteration, to show when adding trees stops helping."""
    train, test = load_train_test(spark, data_dir)
    model = fit_model(BEST_BOOSTING, train, PRICE_FEATURE_SPEC)
    curves = map_concurrently(
        spark,
        lambda df: staged_rmse([model.fitted], df, model.preprocessor)[0],
        (train, test),
    )
    points = [
        {"trees": num_trees, "train_rmse": train_rmse, "test_rmse": test_rmse}
        for num_trees, (train_rmse, test_rmse) in enumerate(zip(*curves))
    ]
    schema = "trees int, train_rmse double, test_rmse double, is_best boolean"
    return create_small_dataframe(
        spark, mark_best(points, "test_rmse", "trees"), schema
    )


def train_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear baseline, tuned random forest and tuned boosted trees, and return the leaderboard."""
    return training.compare_models(
        Warehouse.scratch(spark), *load_train_test(spark, data_dir)
    )


def retrain_promote_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and save the three models with their best known hyperparameters, and return the model registry."""
    return training.retrain(Warehouse.scratch(spark), *load_train_test(spark, data_dir))


def train_and_score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the scoring forest, and return its stored test set predictions."""
    warehouse = Warehouse.scratch(spark)
    _, test = partition_by_split(load_gold_listings(spark, data_dir, spread=True))
    scoring.train_and_score(warehouse, load_train_listings(spark, data_dir), test)
    return warehouse.read(PREDICTIONS_TABLE)


def export_forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the scoring forest on one-hot features, and write and return its decision rules, one row per node."""
    warehouse = Warehouse.scratch(spark)
    _, test = partition_by_split(load_gold_listings(spark, data_dir, spread=True))
    rules.export_forest(warehouse, load_train_listings(spark, data_dir), test)
    return warehouse.read(rules.FOREST_NODES_TABLE)


def backtest_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, scoring each listing with boosted trees retrained at the start of its half-year."""
    warehouse = Warehouse.scratch(spark)
    history.backtest(warehouse, listing_history(spark, data_dir))
    return warehouse.read(history.BACKTEST_TABLE)


def batch_predict_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on the pricing requests with the scoring forest, and return the stored predictions."""
    warehouse = Warehouse.scratch(spark)
    model = fit_model(
        SCORING_FOREST, load_train_listings(spark, data_dir), PRICE_FEATURE_SPEC
    )
    scoring.batch_predict(
        warehouse,
        f"parquet.`{table_path(data_dir, 'pricing_requests')}`",
        PREDICTIONS_TABLE,
        model,
    )
    return warehouse.read(PREDICTIONS_TABLE)


def price_new_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV exports as a new batch, using imputation, encodings and a forest fitted on the bronze history."""
    warehouse = Warehouse.scratch(spark)
    build_silver(
        warehouse, SETTINGS, load_bronze_listings(spark, data_dir, spread=True)
    )
    build_gold(warehouse, SETTINGS)
    model = fit_model(SCORING_FOREST, warehouse.read(TRAIN_TABLE), PRICE_FEATURE_SPEC)
    scoring.price_delivery(
        warehouse, extract_csv_exports(spark, data_dir), model, SETTINGS
    )
    predictions = warehouse.read(scoring.DELIVERY_PREDICTIONS)
    return predictions.select(
        "source_file", "make", "model", "year", "kilometres", "price", "prediction"
    )


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's price with boosted trees, with a 90% prediction interval calibrated per age band.

    Request prices are noisier than listing prices, so the intervals are calibrated on requests that include a price.
    Each half of the requests is calibrated on the other, so a request's own price never leaks into its interval.
    """
    model = fit_model(
        BEST_BOOSTING, load_train_listings(spark, data_dir), PRICE_FEATURE_SPEC
    )
    requests = materialize(
        load_distinct_requests(spark, data_dir, "price", *PRICE_FEATURE_SPEC.inputs)
    )
    folds = train_test_split(requests, 0.5, SETTINGS.seed)
    age_band = sum((col("vehicle_age") >= age).cast("int") for age in AGE_BANDS)
    first_df, second_df = (
        with_prediction_interval(model, *pair, INTERVAL_COVERAGE, age_band)
        for pair in (folds, folds[::-1])
    )
    return first_df.unionByName(second_df).select(
        "record_id", "price", "prediction", "low", "high"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted-tree model's input features by permutation importance on the test set."""
    train, test = load_train_test(spark, data_dir)
    return permutation_importance(
        fit_model(BEST_BOOSTING, train, PRICE_FEATURE_SPEC), test, SETTINGS.seed
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each request's boosted-tree prediction into a base value plus one Shapley value per input feature."""
    model = fit_model(
        BEST_BOOSTING, load_train_listings(spark, data_dir), PRICE_FEATURE_SPEC
    )
    return explain(
        model, load_distinct_requests(spark, data_dir, *PRICE_FEATURE_SPEC.inputs)
    ).drop(*PRICE_FEATURE_SPEC.inputs)
