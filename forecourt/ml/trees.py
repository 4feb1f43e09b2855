"""Feature and training data helpers shared by forests and boosted trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt.ml.preprocessing import FeatureSpec, labelled_rows

FEATURES = "_features"
MAX_ROWS_PER_TASK = 2_000_000


def labelled_inputs(df: DataFrame, spec: FeatureSpec, features: Column) -> DataFrame:
    """Select the ``key``, feature array and ``label`` of each labelled row."""
    encoded_df = labelled_rows(df, spec).select(
        spec.key, features, col(spec.target).cast("double")
    )
    return encoded_df.toDF("key", FEATURES, "label")


def group_param_grid(grid: Sequence, *varying_params: str) -> list[list]:
    """Group hyperparameter configurations that differ only in ``varying_params``."""
    groups = {}
    for config in grid:
        groups.setdefault(
            replace(config, **dict.fromkeys(varying_params, 1)), []
        ).append(config)
    return list(groups.values())
