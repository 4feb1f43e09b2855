"""Training, comparing and promoting price models."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from forecourt.concurrency import map_concurrently
from forecourt.functions.aggregates import regression_metrics, alias_columns
from forecourt.ml.boosting import Boosting
from forecourt.ml.evaluation import evaluate, mark_best
from forecourt.ml.forest import Forest
from forecourt.ml.linear import Linear
from forecourt.ml.model import Learner, Model, fit_model, load_model, save_model
from forecourt.ml.preprocessing import FeatureSpec
from forecourt.ml.tuning import Scores, grid_of, grid_search
from forecourt.sources.tables import create_small_dataframe
from forecourt.sources.warehouse import Warehouse
from forecourt.vehicles import CATEGORICAL_INPUTS, NUMERIC_INPUTS, SEED

PRICE_FEATURE_SPEC = FeatureSpec(CATEGORICAL_INPUTS, NUMERIC_INPUTS, target="price")

# The default forest for scoring, and the best known hyperparameters for each type of tree model.
SCORING_FOREST = Forest(trees=100, depth=10, min_leaf=5)
BEST_FOREST = Forest(trees=50, depth=10, min_leaf=5)
BEST_BOOSTING = Boosting(trees=50, depth=7, rate=0.2)
# The scoring forest with one-hot encoding, so its rules name categories. It is less accurate at this depth.
ONE_HOT_FOREST = replace(SCORING_FOREST, indicators=True)

# Hyperparameter grids for tuning.
FOREST_GRID = grid_of(Forest, trees=(50, 100, 200), depth=(5, 10, 15), min_leaf=(1, 5))
BOOSTING_GRID = grid_of(
    Boosting, trees=(50, 100, 200), depth=(3, 5, 7), rate=(0.05, 0.1, 0.2)
)
RIDGE_GRID = grid_of(Linear, ridge=(0.1, 1.0, 10.0, 100.0, 1000.0))

LEADERBOARD_TABLE = "model_comparison"
REGISTRY_TABLE = "model_registry"

_HYPERPARAMETER_SCHEMA = "model string, trees int, depth int, min_leaf int, rate double"
_LEADERBOARD_SCHEMA = f"{_HYPERPARAMETER_SCHEMA}, rmse double, mae double, r2 double, training_time_s double, is_best boolean"
_REGISTRY_SCHEMA = (
    f"{_HYPERPARAMETER_SCHEMA}, categorical_features array<string>, numeric_features array<string>, target string, "
    "train_rows bigint, rmse double, r2 double, promoted boolean, storage string, created_at timestamp, "
    "training_time_s double"
)
_PROMOTIONS_DIR = "promotions"


def store_model(warehouse: Warehouse, model: Model) -> str:
    """Save a model to a new directory in the warehouse and return its path."""
    model_path = f"{warehouse.root}/models/{model.learner.name}-{uuid.uuid4().hex}"
    save_model(warehouse.spark, model, model_path)
    return model_path


def promote_model(warehouse: Warehouse, model_path: str) -> None:
    """Promote a saved model for scoring. Its path is recorded relative to the root, so the warehouse can be moved."""
    warehouse.journal(_PROMOTIONS_DIR).add(
        {"folder": model_path.removeprefix(f"{warehouse.root}/")}
    )


def load_promoted_model(warehouse: Warehouse) -> Model:
    """Load the most recently promoted model."""
    promotion = warehouse.journal(_PROMOTIONS_DIR).latest()
    if promotion is None:
        raise LookupError(f"No model has been promoted in {warehouse.root}")
    return load_model(warehouse.spark, f"{warehouse.root}/{promotion['folder']}")


def tune_model(
    warehouse: Warehouse, grid: Sequence[Learner], train: DataFrame
) -> tuple[Model, Scores]:
    """Run a grid search, save the best model refitted on the full training set, and report its path."""
    model, scores = grid_search(grid, train, PRICE_FEATURE_SPEC, seed=SEED)
    warehouse.report(
        f"tuning/{model.learner.name}",
        {**model.metadata(), "storage": store_model(warehouse, model)},
    )
    return model, scores


def compare_models(
    warehouse: Warehouse,
    train: DataFrame,
    test: DataFrame,
    grids: Sequence[Sequence[Learner]] | None = None,
) -> DataFrame:
    """Tune each model type, evaluate the best of each on the test set and overwrite the leaderboard.

    The default candidates are ordinary least squares and the best models from `FOREST_GRID` and `BOOSTING_GRID`.
    """
    grids = grids or ([Linear()], FOREST_GRID, BOOSTING_GRID)

    def tune_and_evaluate(grid: Sequence[Learner]) -> dict:
        model = (
            grid_search(grid, train, PRICE_FEATURE_SPEC, seed=SEED)[0]
            if len(grid) > 1
            else fit_model(grid[0], train, PRICE_FEATURE_SPEC)
        )
        return model.metadata() | evaluate(model, test)

    # Run sequentially: a single grid search saturates the cluster, and training times must be comparable.
    results = mark_best([tune_and_evaluate(grid) for grid in grids], "rmse", "model")
    warehouse.replace(
        LEADERBOARD_TABLE,
        create_small_dataframe(warehouse.spark, results, _LEADERBOARD_SCHEMA),
    )
    warehouse.report(
        "comparison", {"best": next((row for row in results if row["is_best"]), None)}
    )
    return warehouse.read(LEADERBOARD_TABLE).orderBy("rmse", "model")


def retrain(
    warehouse: Warehouse,
    train: DataFrame,
    test: DataFrame,
    learners: Sequence[Learner] = (Linear(), BEST_FOREST, BEST_BOOSTING),
) -> DataFrame:
    """Refit and save each learner, verify its predictions after reloading, and promote the model with lowest RMSE."""

    def refit_and_verify(learner: Learner) -> dict:
        model = fit_model(learner, train, PRICE_FEATURE_SPEC)
        model_path = store_model(warehouse, model)
        original_predictions = model.transform(test).withColumnRenamed(
            "prediction", "before_saving"
        )
        mismatch_count = count_if(
            ~col("prediction").eqNullSafe(col("before_saving"))
        ).alias("changed")
        rescored = load_model(warehouse.spark, model_path).transform(
            original_predictions
        )
        (metrics,) = rescored.agg(
            mismatch_count,
            *alias_columns(regression_metrics(PRICE_FEATURE_SPEC.target, "prediction")),
        ).collect()
        if metrics.changed:
            raise RuntimeError(
                f"The model stored in {model_path} prices {metrics.changed:,} rows differently"
            )
        return {**model.metadata(), **metrics.asDict(), "storage": model_path}

    results = mark_best(
        map_concurrently(warehouse.spark, refit_and_verify, learners),
        "rmse",
        "model",
        flag="promoted",
    )
    warehouse.replace(
        REGISTRY_TABLE,
        create_small_dataframe(warehouse.spark, results, _REGISTRY_SCHEMA),
    )
    for row in results:
        if row["promoted"]:
            promote_model(warehouse, row["storage"])
    return warehouse.read(REGISTRY_TABLE)
