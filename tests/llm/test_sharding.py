import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import coalesce, col, lit, octet_length

from forecourt.llm.sharding import (
    assign_shards,
    compute_key_ranges,
    shuffle_key,
    summarize_keys,
    write_shards,
)
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_native_plan,
    documents,
    get_physical_plan,
    with_extra_columns,
)


def shard_documents(docs, num_shards, **options):
    size = coalesce(octet_length("text"), lit(0)) + 1
    return assign_shards(
        docs, num_shards, shuffle_key(), size, ("doc_id", "text"), **options
    )


def collect_by_shard(df):
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def test_key_ranges_have_exact_counts_and_balanced_sizes_for_clustered_keys(spark):
    rng = random.Random(2)
    centres = [-(2**63), -5, 2**40, 2**63 - 2000]
    rows = [
        (rng.choice(centres) + rng.randrange(2000), rng.randint(0, 9))
        for _ in range(6000)
    ]
    sizes_df = make_df(spark, "key bigint, size bigint", rows)
    summary = summarize_keys(sizes_df)
    ranges = compute_key_ranges(sizes_df, summary, 7, slack=0.01)
    assert len(ranges) == 7
    for range_id, splitter in enumerate(ranges.splitters, 1):
        sizes_below = [size for key, size in rows if key < splitter]
        assert (ranges.size_before[range_id], ranges.rows_before[range_id]) == (
            sum(sizes_below),
            len(sizes_below),
        )
        assert (
            abs(sum(sizes_below) - range_id * summary.size / 7)
            <= 0.01 * summary.size / 7
        )
    for key, range_id in sizes_df.select("key", ranges.number(col("key"))).collect():
        assert range_id == sum(splitter <= key for splitter in ranges.splitters)


def test_shard_sizes_are_within_tolerance_with_duplicate_texts(spark):
    rows = [
        (n, "the same text" if n % 3 == 0 else f"{n} " + "x" * (n % 17))
        for n in range(18_000)
    ]
    shards = collect_by_shard(
        shard_documents(documents(spark, rows), 5, tolerance=0.002)
    )
    sizes = [sum(len(row.text) + 1 for row in shard) for shard in shards.values()]
    assert list(shards) == [0, 1, 2, 3, 4] and sum(map(len, shards.values())) == len(
        rows
    )
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.002)


def test_slots_are_ordered_by_key_when_shard_spans_multiple_tasks(spark):
    df = make_df(
        spark, "key bigint", [(None,), *((n * n,) for n in range(999))]
    ).repartition(4)
    shards = collect_by_shard(
        assign_shards(df, 2, col("key"), lit(1), tolerance=0, task_bytes=60)
    )
    assert [len(shard) for shard in shards.values()] == [500, 500]
    assert [row.key for shard in shards.values() for row in shard] == [
        None,
        *(n * n for n in range(999)),
    ]


def test_edge_case_rows_are_sharded_and_written_regardless_of_partitioning(
    spark, tmp_path
):
    sharded = shard_documents(
        with_extra_columns(
            documents(spark, EDGE_CASE_ROWS), "key", "RANGE", "size", "slot"
        ),
        3,
    )
    assert sum(map(len, collect_by_shard(sharded).values())) == len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(sharded, "key", "RANGE", "size")
    write_shards(
        shard_documents(documents(spark, EDGE_CASE_ROWS[::-1], 5), 3),
        str(tmp_path / "shards"),
    )
    columns = ["doc_id", "text", "shard", "slot"]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")).select(columns)
    ) == collect_sorted_tuples(sharded.select(columns))


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    sharded = shard_documents(
        make_df(spark, DOCUMENT_SCHEMA, [(n, str(n)) for n in range(200)]), 2
    )
    assert get_physical_plan(sharded).count("Exchange") == 1
    assert_native_plan(sharded)


def test_handles_empty_input_and_null_sizes(spark):
    assert shard_documents(documents(spark, []), 8).collect() == []
    null_size_df = assign_shards(spark.range(3), 2, col("id"), lit(None))
    assert collect_sorted_tuples(null_size_df) == [(0, 0, 0), (1, 0, 1), (2, 0, 2)]
