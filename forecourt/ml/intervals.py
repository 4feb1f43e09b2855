"""Prediction intervals calibrated on held-out rows (split conformal prediction; Lei et al., 2018)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    lit,
    struct,
    try_divide,
)

from forecourt.functions.measures import residual
from forecourt.ml.model import Model
from forecourt.operators.ranking import order_statistics
from forecourt.sources.scratch import materialize


def with_prediction_interval(
    model: Model,
    df: DataFrame,
    calibration_df: DataFrame,
    coverage: float,
    segment: Column,
) -> DataFrame:
    """Add ``prediction`` and the interval bounds ``low`` and ``high``, with the given coverage in every segment.

    Errors are relative to the prediction, so expensive vehicles get wider intervals than cheap ones. Each value of
    ``segment`` is calibrated separately, so the coverage guarantee holds for any mix of segments. Null segments and
    those with too few calibration rows fall back to the global bounds, which are null if there are too few rows overall.
    """
    prediction = col("prediction")
    scale = F.abs("prediction")
    relative_error = try_divide(residual(model.spec.target, prediction), scale).alias(
        "error"
    )
    segment_and_global = explode(array_distinct(array(segment, lit(None)))).alias(
        "_segment"
    )
    errors_df = materialize(
        model.transform(calibration_df).select(segment_and_global, relative_error)
    )

    def tail_size(n: Column) -> Column:
        """Return how many of the n + 1 gaps to exclude per tail. A new error is equally likely to fall in any gap."""
        return floor(F.round((n + 1) * (1 - coverage) / 2, 9))

    ranks = {"low": lambda n: tail_size(n) - 1, "high": lambda n: n - tail_size(n)}
    quantiles_df = order_statistics(
        errors_df, ["_segment"], "error", ranks, errors_df.count()
    )
    bounds_df = materialize(
        quantiles_df.select("_segment", struct(*ranks).alias("_tails"))
    )
    error_bounds = coalesce(
        "_tails", bounds_df.filter(col("_segment").isNull()).select("_tails").scalar()
    )
    predictions_df = (
        model.transform(df)
        .withColumn("_segment", segment)
        .join(bounds_df, "_segment", "left")
    )
    return predictions_df.withColumns(
        {side: prediction + scale * error_bounds[side] for side in ranks}
    ).drop("_segment", "_tails")
