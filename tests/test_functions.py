"""Tests for column expressions against hand-computed results. Malformed strings are synthetic test data."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from forecourt.functions import measures
from forecourt.functions.aggregates import regression_metrics, alias_columns, pearson
from forecourt.functions.constants import map_lookup
from forecourt.functions.missing import finite_or_null
from forecourt.vehicles import FUEL_NAMES
from tests.helpers import make_df


def values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_safe_ratio_and_row_mean(spark):
    df = make_df(
        spark,
        "a double, b double",
        [(100.0, 50.0), (100.0, 0.0), (3.0, -1.0), (None, 2.0)],
    )
    assert values(df, measures.safe_ratio("a", "b")) == [2.0, None, None, None]
    assert values(df, measures.row_mean("a", "b")) == [75.0, 50.0, 1.0, None]


def test_age_uses_reference_year_or_defaults_to_current_year(spark):
    df = make_df(spark, "year int", [(2020,), (2026,), (None,)])
    assert values(df, measures.age_years("year", 2025)) == [5.0, -1.0, None]
    assert values(df, measures.age_years("year"))[0] == pytest.approx(
        date.today().year - 2020, abs=1
    )


def test_percentages_round_half_up(spark):
    df = make_df(
        spark, "part long, whole long", [(1, 800), (201, 20_000), (2, 3), (0, 0)]
    )
    assert values(df, measures.percentage("part", "whole", places=2)) == [
        0.13,
        1.01,
        66.67,
        None,
    ]


def test_error_columns_are_null_unless_both_inputs_are_finite(spark):
    rows = [(100.0, 120.0), (0.0, -5.0), (math.nan, 1.0), (1.0, math.inf), (None, 1.0)]
    df = make_df(spark, "actual double, guess double", rows)
    errors = df.select(alias_columns(measures.error_columns("actual", "guess")))
    assert list(map(tuple, errors.collect())) == [
        (-20.0, 20.0, 20.0),
        (5.0, 5.0, None),
        *[(None, None, None)] * 3,
    ]


def test_finite_or_null_replaces_nan_and_infinity(spark):
    df = make_df(
        spark, "x double", zip([1e308, -0.5, math.nan, math.inf, -math.inf, None])
    )
    assert values(df, finite_or_null("x")) == [1e308, -0.5, None, None, None, None]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 1, tzinfo=UTC),
        datetime(2025, 2, 28, 23, 59, 59, 999999, UTC),
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500000, UTC))
    dates = values(
        make_df(spark, "at timestamp", zip(timestamps)), measures.utc_date("at")
    )
    assert dates == [ts.date() for ts in timestamps]


def test_r2_and_correlation_are_null_for_zero_variance(spark):
    df = make_df(
        spark,
        "actual double, guess double, same double",
        [(1.0, 1.0, 0.1), (2.0, 2.0, 0.1), (3.0, 4.0, 0.1)],
    )
    metrics = [
        *regression_metrics("actual", "guess").values(),
        regression_metrics("same", "guess")["r2"],
        pearson("actual", "same"),
    ]
    assert list(df.agg(*metrics).first()) == pytest.approx(
        [math.sqrt(1 / 3), 1 / 3, 0.5, None, None]
    )


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_map_lookup_resolves_known_keys_and_returns_null_otherwise(spark, size):
    mapping = {f"k'\"\\é\U0001f697\x00{i}": i / 7 for i in range(size)}
    df = make_df(spark, "key string", zip([*mapping, "other", "", None]))
    assert values(df, map_lookup(col("key"), mapping, "double")) == [
        *mapping.values(),
        None,
        None,
        None,
    ]
