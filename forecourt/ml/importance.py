"""Permutation importance: the increase in model error when one feature is permuted across rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    floor,
    lead,
    lit,
    struct,
    when,
)

from forecourt.functions.measures import stable_uniform
from forecourt.ml.evaluation import regression_metrics
from forecourt.ml.model import Model
from forecourt.ml.preprocessing import labelled_rows
from forecourt.operators.ranking import top_rows
from forecourt.sources.tables import create_small_dataframe

ROWS_PER_PERMUTATION_GROUP = 5_000


def with_permuted_columns(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    seed: int,
    ring: int = ROWS_PER_PERMUTATION_GROUP,
) -> DataFrame:
    """Add a ``donor`` struct holding ``columns`` from a random row, using each row as a source exactly once.

    Rows are randomly partitioned into groups of about ``ring`` rows, and values are shifted cyclically within each
    group. This gives a true permutation of the whole table at the cost of one evenly distributed shuffle.
    """
    num_groups = max(1, math.ceil(df.count() / ring))
    random_value = stable_uniform(key, seed, "permutation")
    window = Window.partitionBy(floor(random_value * num_groups)).orderBy(
        random_value, key
    )
    values = struct(*columns)
    return df.withColumn(
        "donor", coalesce(lead(values).over(window), first(values).over(window))
    )


def permutation_importance(model: Model, test_df: DataFrame, seed: int) -> DataFrame:
    """Return ``base_rmse``, ``shuffled_rmse``, ``rmse_increase`` and its rank (``place``) for each feature.

    All features are scored in a single pass.
    """
    spec = model.spec

    def permute_if_selected(name: str) -> Column:
        return (
            when(col("shuffled") == name, col("donor")[name])
            .otherwise(col(name))
            .alias(name)
        )

    permuted_df = (
        labelled_rows(test_df, spec)
        .select(spec.key, *spec.inputs, spec.target)
        .transform(with_permuted_columns, spec.inputs, spec.key, seed)
        .withColumn("shuffled", explode(lit([None, *spec.inputs])))
        .select("shuffled", spec.target, *map(permute_if_selected, spec.inputs))
    )
    metrics_df = regression_metrics(
        model.transform(permuted_df), spec.target, by=["shuffled"]
    )
    rmse = {row.shuffled: row.rmse for row in metrics_df.collect()}
    importance_df = create_small_dataframe(
        test_df.sparkSession,
        (
            {
                "feature": name,
                "base_rmse": rmse.get(None),
                "shuffled_rmse": rmse.get(name),
            }
            for name in spec.inputs
        ),
        "feature string, base_rmse double, shuffled_rmse double",
    ).withColumn("rmse_increase", col("shuffled_rmse") - col("base_rmse"))
    return top_rows(importance_df, [desc("rmse_increase"), "feature"], len(spec.inputs))
