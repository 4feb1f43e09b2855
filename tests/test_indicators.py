"""Tests for join-based indicator (one-hot) encoding."""

import pytest
from pyspark.sql.functions import array, array_compact, format_string

from forecourt.ml.preprocessing import MAX_VOCABULARY, fit_vocabulary
from forecourt.operators.indicators import encode_indicators, fit_indicators
from tests.helpers import make_df, override_spark_conf, collect_sorted_tuples

CAR_SCHEMA = "id int, make string, fuel string"
COLUMNS = ["make", "fuel"]


@pytest.mark.parametrize("drop_first", [True, False])
def test_indicator_indices_match_model_vocabulary(spark, drop_first):
    train_rows = [
        (1, "b", "Gas"),
        (2, "B", None),
        (3, "é", ""),
        (4, "😀", "b"),
        (5, "Ａ", "Gas"),
        (5, "b ", "Gas"),
    ]
    train_df = make_df(spark, CAR_SCHEMA, train_rows)
    test_df = make_df(
        spark, CAR_SCHEMA, [*train_rows, train_rows[0], (6, "unseen", "Coal")]
    )
    expected_indices = array_compact(
        array(*fit_vocabulary(train_df, COLUMNS).active_indicators(drop_first))
    )
    actual = encode_indicators(
        test_df, fit_indicators(train_df, COLUMNS, drop_first), COLUMNS
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        test_df.withColumn("active", expected_indices)
    )


def test_categories_beyond_max_vocabulary_are_indexed_across_partitions(spark):
    cars = spark.range(MAX_VOCABULARY + 500).withColumn(
        "make", format_string("%07d", "id")
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = encode_indicators(cars, fit_indicators(cars, ["make"]), ["make"])
    assert (
        actual.filter("active = if(id = 0, array(), array(int(id - 1)))").count()
        == cars.count()
    )


def test_empty_training_set_produces_no_active_indicators(spark):
    indicators = fit_indicators(make_df(spark, CAR_SCHEMA, []), COLUMNS)
    assert collect_sorted_tuples(
        encode_indicators(
            make_df(spark, CAR_SCHEMA, [(1, "a", None)]), indicators, COLUMNS
        )
    ) == [(1, "a", None, [])]
