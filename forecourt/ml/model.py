"""A fitted regressor bundled with its preprocessor, and functions to fit, save and load it."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any, ClassVar, Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.missing import quoted_col
from forecourt.ml.boosting import Boosting
from forecourt.ml.forest import Forest
from forecourt.ml.linear import Linear
from forecourt.ml.preprocessing import (
    FeatureSpec,
    Preprocessor,
    fit_preprocessor,
    labelled_rows,
)
from forecourt.operators.columns import require_columns
from forecourt.sources.files import read_json, write_json


class Learner(Protocol):
    """A regression algorithm with its hyperparameters. Learners are frozen dataclasses, ordered simplest first."""

    name: ClassVar[str]

    def fit(self, train_df: DataFrame, preprocessor: Preprocessor) -> Any:
        """Fit on the training rows and return the fitted state that `predict` needs."""

    def predict(
        self, fitted: Any, df: DataFrame, preprocessor: Preprocessor
    ) -> DataFrame:
        """Add a ``prediction`` column. The result may also contain intermediate columns."""

    def save(self, fitted: Any, directory: str) -> dict:
        """Write any large artifacts to the directory and return the remaining state as a JSON-serializable dict."""

    def load(self, state: dict, directory: str) -> Any:
        """Restore the fitted state stored by `save`."""

    @staticmethod
    def held_out_rmse(
        grid: Sequence[Self],
        train_df: DataFrame,
        validation_df: DataFrame,
        preprocessor: Preprocessor,
    ) -> list[float | None]:
        """Return the validation RMSE of each hyperparameter setting, sharing work between fits where possible."""


LEARNERS = {learner_cls.name: learner_cls for learner_cls in (Linear, Forest, Boosting)}


@dataclass(frozen=True)
class Model:
    """A fitted model that scores any batch or streaming DataFrame containing the feature columns."""

    learner: Learner
    preprocessor: Preprocessor
    fitted: Any
    created_at: datetime
    training_time_s: float

    @property
    def spec(self) -> FeatureSpec:
        return self.preprocessor.spec

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Rows are scored independently, so no shuffle is needed."""
        require_columns(df, self.spec.inputs, "model inputs")
        input_df = df.drop("prediction")
        predictions_df = self.learner.predict(self.fitted, input_df, self.preprocessor)
        return predictions_df.select(*map(quoted_col, input_df.columns), "prediction")

    def metadata(self) -> dict:
        """Return the model type, hyperparameters, features, target and training run details."""
        return {
            "model": self.learner.name,
            **asdict(self.learner),
            "categorical_features": list(self.spec.categorical),
            "numeric_features": list(self.spec.numeric),
            "target": self.spec.target,
            "train_rows": self.preprocessor.target.count,
            "created_at": self.created_at,
            "training_time_s": self.training_time_s,
        }


def prepare_training_data(
    train_df: DataFrame, spec: FeatureSpec
) -> tuple[DataFrame, Preprocessor]:
    """Return the labelled training rows and a preprocessor fitted on them."""
    labelled_df = labelled_rows(train_df, spec)
    preprocessor = fit_preprocessor(labelled_df, spec)
    if not preprocessor.target.count:
        raise ValueError(f"No training row has a {spec.target}")
    return labelled_df, preprocessor


def fit_model(learner: Learner, train_df: DataFrame, spec: FeatureSpec) -> Model:
    """Fit the preprocessor and then the regressor."""
    start_time = time.perf_counter()
    labelled_df, preprocessor = prepare_training_data(train_df, spec)
    fitted = learner.fit(labelled_df, preprocessor)
    return Model(
        learner,
        preprocessor,
        fitted,
        datetime.now(UTC),
        time.perf_counter() - start_time,
    )


def save_model(spark: SparkSession, model: Model, directory: str) -> None:
    """Save a model and its metadata to a new directory. A partially written model cannot be loaded."""
    state = model.learner.save(model.fitted, directory)
    write_json(spark, f"{directory}/metadata.json", model.metadata())
    payload = {
        "parameters": asdict(model.learner),
        "preprocessor": asdict(model.preprocessor),
        "fitted": state,
    }
    write_json(spark, f"{directory}/model.json", payload)


def load_model(spark: SparkSession, directory: str) -> Model:
    """Load a model written by `save_model`."""
    payload = read_json(spark, f"{directory}/model.json")
    metadata = read_json(spark, f"{directory}/metadata.json")
    parameters = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in payload["parameters"].items()
    }
    learner = LEARNERS[metadata["model"]](**parameters)
    return Model(
        learner,
        Preprocessor.from_dict(payload["preprocessor"]),
        learner.load(payload["fitted"], directory),
        datetime.fromisoformat(metadata["created_at"]),
        metadata["training_time_s"],
    )
