"""Tests for price trends and backtests, using hand-built listings and a NumPy least-squares reference."""

import math
from datetime import UTC, date, datetime
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from forecourt.plans import history
from forecourt.queries import market, models
from forecourt.queries.inputs import listing_history
from tests.helpers import (
    assert_tables_equal,
    make_df,
    run_sql,
    collect_sorted_tuples,
    median_relative_error,
)

LISTING_SCHEMA = "make string, model string, year int, region string, listed_at timestamp, price double"
BACKTEST_ROWS_SQL = """
WITH dated AS (
    SELECT *, time_bucket(INTERVAL 6 MONTHS, make_timestamp(epoch_us(listed_at)))::DATE AS period_start
    FROM listing_history
)
SELECT record_id, period_start, rank() OVER (ORDER BY period_start) - 1 AS train_rows, price,
    CASE WHEN isfinite(sale_price) AND sale_price > 0 THEN sale_price END AS paid
FROM dated QUALIFY train_rows > 0
"""


@pytest.mark.parametrize(
    "growth", [1.1, 1.0], ids=["rising prices", "changing mix only"]
)
def test_price_index_is_unaffected_by_changes_in_vehicle_mix(spark, growth):
    # Each model is listed for two months at three times the previous model's price, and volume grows every month.
    rows = [
        (
            "Arden",
            f"M{model}",
            2020,
            None,
            datetime(2024, month, 1, tzinfo=UTC),
            1000 * 3**model * growth**month,
        )
        for model in range(1, 6)
        for month in (model, model + 1)
        for _ in range(month)
    ]
    index = history.price_index(make_df(spark, LISTING_SCHEMA, rows)).select(
        "month", "price_index"
    )
    assert collect_sorted_tuples(index) == [
        (date(2024, 1 + n, 1), pytest.approx(100 * growth**n)) for n in range(6)
    ]


@pytest.mark.parametrize("fixture", ["small_dir", "medium_dir", "odd_dir"])
def test_price_factors_match_minimum_norm_least_squares(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    listings = pd.read_parquet(f"{data_dir}/listing_history.parquet")
    listings = listings[
        (listings.make.fillna("") != "") & (listings.model.fillna("") != "")
    ]
    regions = listings.region.fillna("").replace("", "Unknown")
    categories = pd.DataFrame(
        {"region": regions, "month": listings.listed_at.dt.strftime("%m")}
    )
    terms = pd.get_dummies(categories, prefix_sep=":", dtype=float)
    counts = {**terms.sum(), "trend:yearly": len(listings)}
    terms["trend:yearly"] = (
        listings.listed_at - listings.listed_at.min()
    ) / pd.Timedelta(days=365.25)
    terms["label"] = np.log(listings.price)
    demeaned = terms - terms.groupby(
        [listings.make, listings.model, listings.year]
    ).transform("mean")
    effects = np.linalg.lstsq(
        demeaned.drop(columns="label"), demeaned.label, rcond=1e-9
    )[0]

    actual = {
        f"{r.dimension}:{r.label}": r[2:]
        for r in market.region_season_price_factors(spark, data_dir).collect()
    }
    assert actual == {
        name: (n, pytest.approx(math.exp(e), rel=1e-7))
        for (name, n), e in zip(counts.items(), effects)
    }


def test_price_factors_are_neutral_for_single_listing_and_empty_for_empty_input(spark):
    single_listing = make_df(
        spark,
        LISTING_SCHEMA,
        [("Arden", "Kite", 2020, None, datetime(2024, 3, 1, tzinfo=UTC), 9000.0)],
    )
    neutral_factors = [
        ("month", "03", 1, 1),
        ("region", "Unknown", 1, 1),
        ("trend", "yearly", 1, 1),
    ]
    assert (
        collect_sorted_tuples(history.fit_price_factors(single_listing))
        == neutral_factors
    )
    assert history.fit_price_factors(single_listing.limit(0)).collect() == []


def test_backtest_error_is_bounded_for_periods_with_enough_training_rows(
    spark, medium_dir
):
    actual = models.backtest_price_model(spark, medium_dir)
    assert_tables_equal(
        actual.drop("prediction").toArrow(), run_sql(medium_dir, BACKTEST_ROWS_SQL)
    )
    eligible_rows = actual.where("train_rows >= 5000").orderBy("period_start").collect()
    errors = [
        median_relative_error(rows)
        for _, rows in groupby(eligible_rows, lambda row: row.period_start)
    ]
    assert errors and max(errors) <= 0.15
