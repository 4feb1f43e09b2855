"""Skew join tests: a hot key with a third of all rows is split across tasks when the other side cannot be broadcast."""

import pytest

from forecourt.llm.capture_index import build_capture_index
from forecourt.llm.html_extraction import extract_main_text
from forecourt.llm.simhash import near_duplicate_groups
from tests.helpers import make_df
from tests.llm.corpus import documents, get_physical_plan, generate_text

NUM_ROWS = 1800


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with broadcast joins disabled and AQE skew thresholds low enough for a few kilobytes of data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    return session


def skewed_group_key(n):
    return n if n % 3 else 0


def run_skew_join(df):
    rows = sorted(map(tuple, df.collect()))
    assert "skew=true" in get_physical_plan(df)
    return rows


def test_extract_main_text_uses_skew_join_for_hot_host(cramped):
    rows = [
        (
            n,
            f"http://site{skewed_group_key(n)}.test/{n}",
            f"<article><p>{generate_text(n, 12)}</article>",
        )
        for n in range(NUM_ROWS)
    ]
    pages_df = make_df(
        cramped, "page_id bigint, url string, html string", rows
    ).repartition(4)
    actual = run_skew_join(extract_main_text(pages_df).select("page_id", "text"))
    assert actual == [(n, generate_text(n, 12)) for n in range(NUM_ROWS)]


def test_near_duplicate_groups_uses_skew_join_for_hot_text(cramped):
    docs_df = documents(
        cramped,
        [(n, generate_text(skewed_group_key(n), 12)) for n in range(NUM_ROWS)],
        partitions=4,
    )
    actual = run_skew_join(
        near_duplicate_groups(docs_df).select("doc_id", "component_id")
    )
    assert actual == [(n, skewed_group_key(n)) for n in range(NUM_ROWS)]


def test_build_capture_index_uses_skew_join_for_hot_url(cramped):
    rows = [
        (f"{n:05d}", f"http://site.test/{skewed_group_key(n)}", "2024-01-01T00:00:00Z")
        for n in range(NUM_ROWS)
    ]
    records_df = make_df(
        cramped, "record_id string, url string, date string", rows
    ).repartition(4)
    actual = run_skew_join(
        build_capture_index(records_df).select("record_id", "capture_no")
    )
    assert actual == [
        (f"{n:05d}", 0 if skewed_group_key(n) else n // 3) for n in range(NUM_ROWS)
    ]
