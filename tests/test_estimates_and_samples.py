"""Tests that approximate and sampling queries stay within their error bounds, using exact SQL as the reference."""

import math

import pytest

from forecourt.queries import (
    cleaning,
    cleaning_sql,
    features,
    market,
    market_sql,
    predictions,
    profiling,
)
from forecourt.queries.shared_sql import (
    LABELLED_ESTIMATES,
    category,
    parse_odometer_sql,
)
from forecourt.vehicles import EXPORT_COLUMNS
from tests.helpers import assert_tables_equal, run_sql, sql_rows, sql_value


def test_approx_median_imputation_is_within_one_percent_rank_error(spark, data_dir):
    actual = cleaning.approx_median_imputation(spark, data_dir).toArrow()
    readings_sql = f"(SELECT record_id, make, model, year, {parse_odometer_sql('kilometres')}::DOUBLE AS km FROM raw_listings)"
    exact_sql = f"(SELECT * FROM ({cleaning_sql.MEDIAN_IMPUTATIONS}) WHERE column_name = 'kilometres')"
    fill_sources_sql = f"""
    SELECT record_id, coalesce(fill_source, 'original') AS fill_source
    FROM {readings_sql} LEFT JOIN {exact_sql} USING (record_id)"""
    assert_tables_equal(
        actual.drop_columns("kilometres"), run_sql(data_dir, fill_sources_sql)
    )
    changed_count_sql = f"SELECT count(*) FROM found JOIN {readings_sql} USING (record_id) WHERE km <> coalesce(kilometres, -1)"
    assert sql_value(data_dir, changed_count_sql, found=actual) == 0
    max_tail_fraction_sql = f"""
    SELECT greatest(avg((donor.km < kilometres)::INT), avg((donor.km > kilometres)::INT)) AS share
    FROM found JOIN {readings_sql} own USING (record_id) JOIN {readings_sql} donor
        ON fill_source = 'overall'
        OR (own.make, own.model, own.year) IS NOT DISTINCT FROM (donor.make, donor.model, donor.year)
    WHERE own.km IS NULL AND donor.km IS NOT NULL GROUP BY own.record_id ORDER BY share DESC"""
    assert sql_value(data_dir, max_tail_fraction_sql, found=actual) <= 0.51


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    actual = market.approx_price_quantiles(spark, data_dir).toArrow()
    prices_sql = f"""(
        UNPIVOT (SELECT price, {category("make")} AS make, {category("body_type")} AS body_type, 'all' AS market
                 FROM listing_features)
        ON make, body_type, market INTO NAME dimension VALUE segment)"""
    ranks_sql = f"""
    SELECT pct, n, count(*) AS listings,
        100 * avg((listed.price < found.price)::INT) AS below, 100 * avg((listed.price > found.price)::INT) AS above
    FROM {prices_sql} listed LEFT JOIN found USING (dimension, segment) GROUP BY dimension, segment, pct, n"""
    rows = sql_rows(data_dir, ranks_sql, found=actual)
    segment_count = sql_value(
        data_dir, f"SELECT count(DISTINCT (dimension, segment)) FROM {prices_sql}"
    )
    assert len(rows) == actual.num_rows == 7 * segment_count
    assert all(
        r["n"] == r["listings"]
        and r["below"] <= r["pct"] + 1
        and r["above"] <= 101 - r["pct"]
        for r in rows
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    actual = {
        name: stats
        for name, *stats in profiling.approx_column_cardinality(
            spark, data_dir
        ).collect()
    }
    assert list(actual) == list(EXPORT_COLUMNS)
    for name, dtype in EXPORT_COLUMNS.items():
        not_nan_filter = f"NOT isnan({name})" if dtype == "double" else "true"
        counts_sql = f"SELECT count({name}) AS n, count(DISTINCT {name}) AS d FROM raw_listings WHERE {not_nan_filter}"
        (exact,) = sql_rows(data_dir, counts_sql)
        assert actual[name] == [exact["n"], pytest.approx(exact["d"], rel=0.05)]


def test_approx_frequent_models_include_heavy_hitters_and_exclude_rare_models(
    spark, data_dir
):
    counts_sql = "SELECT make, model, count(*) AS n FROM raw_listings WHERE make <> '' AND model <> '' GROUP BY ALL"
    exact = {
        (row["make"], row["model"]): row["n"] for row in sql_rows(data_dir, counts_sql)
    }
    total = sum(exact.values())
    actual = {
        (row.make, row.model): row
        for row in profiling.approx_frequent_models(spark, data_dir).collect()
    }
    assert {key for key, n in exact.items() if n >= total / 100} <= actual.keys()
    for key, row in actual.items():
        assert exact[key] >= total / 200
        assert row[2:] == (pytest.approx(exact[key], abs=total / 400), total)


def test_plot_sample_returns_ten_percent_of_rows_unmodified(spark, medium_dir):
    actual = market.sample_if_large(spark, medium_dir).toArrow()
    source_rows_sql = f"SELECT {', '.join(actual.column_names)} FROM listing_features SEMI JOIN found USING (record_id)"
    assert_tables_equal(actual, run_sql(medium_dir, source_rows_sql, found=actual))
    row_count = sql_value(medium_dir, "SELECT count(*) FROM listing_features")
    assert abs(actual.num_rows - row_count / 10) <= 1.5 * math.sqrt(row_count)


def test_sampled_histograms_match_exact_counts_within_tolerance(spark, data_dir):
    actual = {
        row[:2]: row
        for row in market.sampled_feature_histograms(spark, data_dir).collect()
    }
    exact = sql_rows(data_dir, market_sql.FEATURE_HISTOGRAMS)
    is_sampled = sql_value(data_dir, "SELECT count(*) > 10000 FROM listing_features")
    assert len(actual) == len(exact)
    for row in exact:
        tolerance = 15 * math.sqrt(row["n"]) + 40 if is_sampled else 0
        estimated = actual[row["feature"], row["bin"]]
        assert estimated[2:] == (
            pytest.approx(row["lower_edge"]),
            pytest.approx(row["n"], abs=tolerance),
        )


def test_scatter_points_are_not_sampled_for_large_prediction_log(spark, large_dir):
    expected_sql = f"SELECT record_id, model_version, price, prediction, residual FROM {LABELLED_ESTIMATES}"
    assert_tables_equal(
        predictions.prediction_scatter_points(spark, large_dir).toArrow(),
        run_sql(large_dir, expected_sql),
    )


def test_imputation_preview_returns_five_rows_with_exact_medians(spark, data_dir):
    actual = cleaning.preview_imputed_rows(spark, data_dir).toArrow()
    expected_sql = f"""
    SELECT record_id, make, model, year, kilometres AS raw_kilometres, filled_value AS filled_kilometres
    FROM raw_listings JOIN ({cleaning_sql.MEDIAN_IMPUTATIONS}) USING (record_id) SEMI JOIN found USING (record_id)
    WHERE column_name = 'kilometres'"""
    assert actual.num_rows == 5
    assert_tables_equal(actual, run_sql(data_dir, expected_sql, found=actual))


def test_train_test_split_keeps_all_rows_and_is_proportional_per_make(
    spark, medium_dir
):
    actual = features.stable_train_test_split(spark, medium_dir).toArrow()
    assert_tables_equal(
        actual.drop_columns("split"),
        run_sql(medium_dir, "SELECT record_id, price FROM clean_listings"),
    )
    split_sizes_sql = """
    SELECT count(*) AS n, count(*) FILTER (split = 'train') AS train
    FROM clean_listings JOIN found USING (record_id) GROUP BY ROLLUP (make) HAVING n >= 100"""
    for row in sql_rows(medium_dir, split_sizes_sql, found=actual):
        assert abs(row["train"] - 0.8 * row["n"]) <= 2 * math.sqrt(row["n"])
