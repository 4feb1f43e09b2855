"""Force large-table query plans on small inputs to check their results and that no task gets all rows of a hot key."""

import re

import pytest
from forecourt.operators import ranking
from forecourt.plans.training import PRICE_FEATURE_SPEC
from forecourt.queries import inputs
from forecourt.session import apply_session_defaults
from tests.helpers import assert_tables_equal, executed_plan, override_spark_conf

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 0)
    with override_spark_conf(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return skewed listings in which a third of the rows are duplicates of one vehicle."""
    return spark.range(0, 60_000, 1, 6).selectExpr(
        "xxhash64(id) AS record_id",
        "IF(id % 3 = 0, 0, id % 100) AS model",
        "IF(id % 3 = 0, 0, id % 7) AS year",
        "IF(id % 3 = 0, NULL, double(id % 11)) AS km",
    )


def test_top_rows_per_group_applies_limit_before_shuffle(skewed):
    plan = executed_plan(
        ranking.top_rows_per_group(skewed, ["model"], ["record_id"], 3)
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_exact_quantiles_do_not_buffer_groups_in_memory(skewed):
    plan = executed_plan(
        ranking.quantiles(skewed, ["model"], "record_id", {"median": 0.5})
    )
    assert not re.search(
        "ObjectHashAggregate|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_quantiles_are_unchanged_by_large_row_count_hint(skewed):
    default_df, hinted_df = (
        ranking.quantiles(skewed, ["year"], "record_id", {"q": 0.3}, row_count)
        for row_count in (None, 10**12)
    )
    assert_tables_equal(hinted_df.toArrow(), default_df.toArrow())


def test_session_defaults_do_not_override_user_config(spark):
    user_set_key = "spark.sql.codegen.hugeMethodLimit"
    unset_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with override_spark_conf(spark, {user_set_key: "1234"}):
        spark.conf.unset(unset_key)
        apply_session_defaults(spark)
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == (
            "1234",
            "true",
        )
