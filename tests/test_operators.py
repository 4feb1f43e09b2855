"""Test operators on small DataFrames against hand-computed results."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from forecourt.ml.preprocessing import FeatureSpec, fit_preprocessor
from forecourt.operators import columns, sampling
from tests.helpers import make_df

NAN = math.nan


def test_normalize_names_cleans_columns_and_rejects_collisions(spark):
    df = spark.range(1).selectExpr(
        "1 AS ` Body Type `", "2 AS `a  b`", "3 AS `Price.CAD`"
    )
    assert columns.normalize_names(df).columns == ["Body_Type", "a__b", "Price.CAD"]
    with pytest.raises(ValueError, match="body_type"):
        columns.normalize_names(df.withColumn("body_type", lit(4)))


def test_add_lineage_prepends_lineage_columns(spark):
    ingested_at = datetime(2025, 1, 2, tzinfo=UTC)
    result = columns.add_lineage(
        spark.range(0, 6, 1, 3).toDF("a.b"), "/exports/june.csv", at=ingested_at
    ).toArrow()
    assert result.column_names == [
        "record_id",
        "ingestion_timestamp",
        "source_file",
        "a.b",
    ]
    ids, timestamps, files, _ = (set(column.to_pylist()) for column in result.columns)
    assert (len(ids), timestamps, files) == (6, {ingested_at}, {"june.csv"})


def test_conform_and_coerce_types_rename_cast_and_add_timestamp(spark):
    df = make_df(
        spark, "Year string, notes string", [("2020", "a"), (" ", "b"), ("soon", "c")]
    )
    conformed_df = columns.coerce_types(
        columns.conform(df, {"year": "Year"}, stamp="at"), {"year": "int"}
    )
    assert conformed_df.dtypes == [("year", "int"), ("at", "timestamp")]
    assert [row.year for row in conformed_df.collect()] == [2020, None, None]


def test_impute_by_rule_uses_first_matching_keyword(spark):
    rows = [
        ("Pickup Truck", None),
        ("coupe", NAN),
        ("SUV Coupe", None),
        (None, None),
        ("Truck", 0.0),
    ]
    df = make_df(spark, "body string, seats double", rows)
    imputed_df = columns.impute_by_rule(
        df, "seats", "body", {"SUV": 7.0, "TRUCK": 2.0, "COUPE": 4.0}, 5.0
    )
    assert [row.seats for row in imputed_df.collect()] == [2, 4, 7, 5, 0]


def test_split_assignment_is_stable_when_rows_are_added_or_reordered(spark):
    small_df = spark.range(2000).toDF("record_id")
    large_df = spark.range(9000, -1, -1, 7).toDF("record_id")
    before, after = (
        dict(sampling.union_splits(*sampling.train_test_split(df, 0.8, 42)).collect())
        for df in (small_df, large_df)
    )
    assert len(after) == 9001 and before.items() <= after.items()
    assert abs(list(after.values()).count("train") - 0.8 * 9001) < 2 * math.sqrt(9001)


def test_sample_if_large_only_samples_above_threshold(spark):
    at_threshold_df, above_threshold_df = (
        spark.range(num_rows).toDF("record_id") for num_rows in (10_000, 10_001)
    )
    assert sampling.sample_if_large(at_threshold_df, seed=1).count() == 10_000
    assert (
        abs(sampling.sample_if_large(above_threshold_df, seed=1).count() - 1000) < 150
    )


def test_preprocessor_is_fitted_on_training_data_only(spark):
    schema = "make string, x double, price double"
    train_df = make_df(
        spark, schema, [("b", 1.0, 10.0), ("a", 2.0, 20.0), ("", 3.0, 60.0)]
    )
    fitted = fit_preprocessor(train_df, FeatureSpec(["make"], ["x"], "price"))
    test_df = make_df(
        spark, schema, [(None, 3.0, None), ("b", NAN, None), ("z", 1.0, None)]
    )
    (one_hot_index,) = fitted.vocabulary.active_indicators(drop_first=True)
    z_score = math.sqrt(1.5)
    assert list(
        map(
            tuple,
            test_df.select(
                one_hot_index, fitted.indicator_vector, fitted.level_vector
            ).collect(),
        )
    ) == [
        (None, pytest.approx([1, 0, 0, z_score]), [30, 3]),
        (1, [0, 0, 1, 0], [30, 2]),
        (None, pytest.approx([0, 0, 0, -z_score]), [30, 1]),
    ]


def test_target_encoding_shrinks_towards_mean_and_skips_rare_categories(spark):
    rows = [("common", 10.0)] * 8 + [("rare", 60.0)] * 2
    fitted = fit_preprocessor(
        make_df(spark, "make string, price double", rows),
        FeatureSpec(["make"], [], "price"),
    )
    assert fitted.vocabulary.values == {"make": {"common": 12.0, "rare": None}}
