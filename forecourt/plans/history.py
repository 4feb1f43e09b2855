"""Price trend analysis and walk-forward model backtesting on historical listings."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    exp,
    lag,
    lit,
    log,
    lpad,
    make_date,
    struct,
    trunc,
    unix_micros,
    when,
    year,
)

from forecourt.concurrency import map_concurrently
from forecourt.functions.aggregates import regression_metrics, alias_columns
from forecourt.functions.measures import residual, utc_date
from forecourt.functions.missing import finite_or_null
from forecourt.ml.model import Learner, fit_model
from forecourt.ml.moments import Design
from forecourt.ml.preprocessing import fit_vocabulary
from forecourt.ml.solvers import solve_least_squares
from forecourt.operators.reshaping import explode_rows
from forecourt.plans.training import BEST_BOOSTING, PRICE_FEATURE_SPEC
from forecourt.sources.tables import create_small_dataframe
from forecourt.sources.warehouse import Warehouse
from forecourt.vehicles import MODEL_YEAR_KEY

BACKTEST_TABLE = "backtest_predictions"
BACKTEST_ERRORS_TABLE = "backtest_errors"

_BACKTEST_SCHEMA = "record_id bigint, period_start date, train_rows bigint, price double, paid double, prediction double"
_FACTOR_SCHEMA = "dimension string, label string, n bigint, factor double"
_MICROSECONDS_PER_YEAR = 365.25 * 86_400e6


def _filter_known_make_model(history_df: DataFrame) -> DataFrame:
    return history_df.filter((col("make") != "") & (col("model") != ""))


def price_index(history_df: DataFrame) -> DataFrame:
    """Compute a chained matched-model index of asking prices by UTC month, with the first month set to 100.

    Each make, model and year that was also listed in the previous month contributes the change in its geometric mean
    price. The monthly link is the precision-weighted average of these changes, so shifts in inventory mix do not
    affect the index. ``matched`` counts the listings used in the link. A month with no matches carries the previous
    index forward.
    """
    month = col("month")
    monthly_prices_df = (
        _filter_known_make_model(history_df)
        .groupBy(*MODEL_YEAR_KEY, trunc(utc_date("listed_at"), "month").alias("month"))
        .agg(count("*").alias("n"), avg(log("price")).alias("level"))
    )
    # Both windows stay small, with one row per month in each partition.
    previous = lag(struct("month", "n", "level")).over(
        Window.partitionBy(*MODEL_YEAR_KEY).orderBy(month)
    )
    weight = when(
        add_months("before.month", 1) == month, 1 / (1 / col("n") + 1 / col("before.n"))
    )
    links_df = (
        monthly_prices_df.withColumn("before", previous)
        .groupBy(month)
        .agg(
            F.sum("n").alias("listings"),
            F.sum(when(weight > 0, col("n")).otherwise(0)).alias("matched"),
            coalesce(
                F.sum(weight * (col("level") - col("before.level"))) / F.sum(weight),
                lit(0.0),
            ).alias("link"),
        )
    )
    return links_df.withColumn(
        "price_index", 100 * exp(F.sum("link").over(Window.orderBy(month)))
    ).drop("link")


def fit_price_factors(history_df: DataFrame) -> DataFrame:
    """Estimate multiplicative price factors for region, calendar month and the annual market trend.

    Log price is fitted by least squares, with a fixed effect for each make, model and year. The minimum-norm
    solution is used, so the region factors multiply to 1, as do the month factors.
    """
    listings_df = _filter_known_make_model(history_df).select(
        *MODEL_YEAR_KEY,
        "region",
        lpad(F.month(utc_date("listed_at")).cast("string"), 2, "0").alias("month"),
        unix_micros("listed_at").alias("time"),
        log("price").alias("label"),
    )
    (start,) = listings_df.agg(F.min("time")).first()
    if start is None:
        return create_small_dataframe(history_df.sparkSession, [], _FACTOR_SCHEMA)
    vocabulary = fit_vocabulary(listings_df, ["region", "month"])
    positions = dict(
        zip(vocabulary.values, vocabulary.active_indicators(drop_first=False))
    )
    encoded_df = listings_df.withColumns(
        {**positions, "time": (col("time") - start) / _MICROSECONDS_PER_YEAR}
    )
    terms = [
        (dimension, label)
        for dimension, labels in vocabulary.values.items()
        for label in labels
    ]
    moments, counts = Design(
        encoded_df, len(terms), list(positions), ["time", "label"]
    ).moments_within(MODEL_YEAR_KEY)

    estimates = zip(
        [*terms, ("trend", "yearly")],
        [*counts[: len(terms)], moments.rows],
        solve_least_squares(moments),
    )
    factors = (
        {
            "dimension": dimension,
            "label": label,
            "n": int(n),
            "factor": math.exp(effect),
        }
        for (dimension, label), n, effect in estimates
    )
    return create_small_dataframe(history_df.sparkSession, factors, _FACTOR_SCHEMA)


def backtest(
    warehouse: Warehouse, history_df: DataFrame, learner: Learner = BEST_BOOSTING
) -> dict:
    """Run an expanding-window backtest, scoring each UTC half-year with a model trained on all earlier listings.

    Overwrites the predictions table and the table of per-period errors against asking and sale prices. The first
    period has no training data and is not scored. Sale prices are never used in training.
    """
    spark = warehouse.spark
    listed_at = col("listed_at")
    listed_date = utc_date("listed_at")
    half_year = make_date(
        year(listed_date), when(F.month(listed_date) <= 6, 1).otherwise(7), lit(1)
    )
    periods = sorted(
        start for (start,) in history_df.select(half_year).dropna().distinct().collect()
    )

    def score_period(period: date) -> DataFrame:
        start = datetime(period.year, period.month, 1, tzinfo=UTC)
        end = datetime(period.year + period.month // 7, 8 - period.month, 1, tzinfo=UTC)
        model = fit_model(
            learner, history_df.filter(listed_at < start), PRICE_FEATURE_SPEC
        )
        return model.transform(
            history_df.filter((listed_at >= start) & (listed_at < end))
        ).select(
            "record_id",
            lit(period).alias("period_start"),
            lit(model.preprocessor.target.count).alias("train_rows"),
            "price",
            when(finite_or_null("sale_price") > 0, col("sale_price")).alias("paid"),
            "prediction",
        )

    period_dfs = map_concurrently(spark, score_period, periods[1:], at_once=4)
    row_count = warehouse.replace(
        BACKTEST_TABLE,
        reduce(
            DataFrame.union,
            period_dfs,
            create_small_dataframe(spark, [], _BACKTEST_SCHEMA),
        ),
    )

    error = residual("actual", "prediction")
    metrics = {
        "n": count(error),
        "mean_residual": avg(error),
        **regression_metrics("actual", "prediction"),
    }
    actuals = explode_rows(
        {"against": name, "actual": col(name)} for name in ("price", "paid")
    )
    evaluation_df = warehouse.read(BACKTEST_TABLE).select(
        "period_start", "prediction", actuals
    )
    warehouse.replace(
        BACKTEST_ERRORS_TABLE,
        evaluation_df.groupBy("period_start", "against").agg(*alias_columns(metrics)),
    )
    period_errors = [
        row.asDict() for row in sorted(warehouse.read(BACKTEST_ERRORS_TABLE).collect())
    ]
    return warehouse.report("backtest", {"rows": row_count, "periods": period_errors})
