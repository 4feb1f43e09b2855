"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993), implemented with DataFrame operations only.

Sampling, as in ``repartitionByRange``, only approximately balances row counts. Here all partitions count the exact
bytes between candidate key boundaries, and boundaries that miss their target are refined with a finer histogram.
These passes read only keys and sizes. The full rows are shuffled once, after the splitters are known.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from forecourt.llm.expressions import (
    count_at_most,
    long_array,
    text_or_empty,
    unique_column_name,
)
from forecourt.llm.tasks import shuffle_partitions
from forecourt.sources.scratch import materialize

MIN_KEY = -(2**63)
# Each pass returns about this many buckets, or four per unresolved splitter if that is more.
_PROBES_PER_PASS = 2**13
# Number of low bits of the shuffle key taken from the document id hash. The rest come from the text hash.
_ID_BITS = 24


class KeyBucket(NamedTuple):
    """Statistics for one histogram bucket: minimum key, maximum key, total size and row count."""

    low: int
    high: int
    size: int
    rows: int


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of a bigint key, with the exact cumulative size and row count before each range."""

    splitters: list[int]
    size_before: list[int]
    rows_before: list[int]

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def number(self, key: Column) -> Column:
        """Return the zero-based index of the range that contains the key."""
        return count_at_most(self.splitters, key)


def summarize_keys(sizes_df: DataFrame) -> KeyBucket:
    """Return the key bounds and totals of a DataFrame with bigint ``key`` and ``size``. All are 0 for empty input."""
    return KeyBucket(
        *(value or 0 for value in sizes_df.agg(*_bucket_aggregates()).first())
    )


def compute_key_ranges(
    sizes_df: DataFrame, summary: KeyBucket, num_ranges: int, slack: float
) -> KeyRanges:
    """Split the keys into ``num_ranges`` equal-size ranges, with a boundary error of at most ``slack`` ranges.

    Rows with the same key are never split, so a key whose size exceeds the slack gets the nearest possible boundary.
    This can produce empty ranges. Trailing empty ranges are omitted.
    """
    range_size = summary.size / num_ranges
    targets = [range_size * i for i in range(1, num_ranges)] if summary.size else []
    buckets, shift = [summary], None
    while True:
        offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        boundaries, to_refine = [], set()
        for target in targets:
            idx = bisect_right(offsets, target) - 1
            boundaries.append(
                min(idx, idx + 1, key=lambda boundary: abs(offsets[boundary] - target))
            )
            if (
                abs(offsets[boundaries[-1]] - target) > slack * range_size
                and buckets[idx].low < buckets[idx].high
            ):
                to_refine.add(buckets[idx])
        if not to_refine:
            break
        refined, shift = _refine_buckets(sizes_df, to_refine, shift)
        buckets = sorted(
            [*(bucket for bucket in buckets if bucket not in to_refine), *refined]
        )

    starts = [0, *(boundary for boundary in boundaries if boundary < len(buckets))]
    cum_rows = [0, *accumulate(bucket.rows for bucket in buckets)]
    return KeyRanges(
        [buckets[i].low for i in starts[1:]],
        [offsets[i] for i in starts],
        [cum_rows[i] for i in starts],
    )


def shuffle_key(
    id_column: str = "doc_id", text_column: str = "text", seed: int = 0
) -> Column:
    """Build a pseudorandom sort key that keeps identical texts adjacent. Large duplicate groups can still be split."""
    id_mask = (1 << _ID_BITS) - 1
    text_bits = xxhash64(lit(seed), text_or_empty(text_column)).bitwiseAND(~id_mask)
    return text_bits.bitwiseOR(xxhash64(lit(seed), id_column).bitwiseAND(id_mask))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tie_break: tuple[str, ...] = (),
    tolerance: float = 0.005,
    task_bytes: int = 2**30,
) -> DataFrame:
    """Sort rows by the bigint ``key`` into shards of near-equal total ``size``, adding ``shard`` and ``slot``.

    Each shard deviates from the mean size by at most the fraction ``tolerance``, unless a single key is larger than
    that. ``slot`` is the zero-based row position within a shard, ordered by the key and then the ``tie_break``
    columns. No task has to sort a whole shard: shards are split into ranges of at most about ``task_bytes``, whose
    slot offsets are derived from the histogram's exact row counts.

    Null keys sort first, and a null or negative size counts as 0. Equal keys and duplicate rows share a shard and get
    consecutive slots. With too few rows some shards stay empty, and empty input returns an empty result.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError(
            "Sharding needs at least one shard and a tolerance that is not negative"
        )
    key = coalesce(key.cast("bigint"), lit(MIN_KEY))
    sizes_df = materialize(
        df.select(key.alias("key"), greatest(size.cast("bigint"), lit(0)).alias("size"))
    )
    summary = summarize_keys(sizes_df)
    per_shard = math.ceil(
        max(shuffle_partitions(df.sparkSession), summary.size / task_bytes) / num_shards
    )
    ranges = compute_key_ranges(
        sizes_df,
        summary,
        num_shards * per_shard,
        slack=min(tolerance * per_shard / 2, 0.25),
    )

    key_column = unique_column_name(df, "key")
    range_column = unique_column_name(df, "range")
    range_id = col(range_column)
    keyed_df = df.withColumn(key_column, key).withColumn(
        range_column, ranges.number(col(key_column))
    )
    offsets = [
        rows - ranges.rows_before[i - i % per_shard]
        for i, rows in enumerate(ranges.rows_before)
    ]
    row_num = row_number().over(
        Window.partitionBy(range_id).orderBy(key_column, *tie_break)
    )
    columns = {
        "shard": floor(range_id / per_shard).cast("int"),
        "slot": long_array(offsets)[range_id] + row_num - 1,
    }
    return (
        keyed_df.repartitionById(len(ranges), range_id)
        .withColumns(columns)
        .drop(key_column, range_column)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of `assign_shards` to a new folder as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _bucket_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), count("*")]


def _refine_buckets(
    df: DataFrame, buckets: set[KeyBucket], shift: int | None
) -> tuple[list[KeyBucket], int]:
    """Compute a finer histogram of the given buckets. Bucket boundaries are multiples of ``2**shift``."""
    if shift is not None:
        df = df.filter(
            f"shiftright(key, {shift}) IN ({', '.join(f'{bucket.low >> shift}L' for bucket in buckets)})"
        )
    split_bits = max(2, (_PROBES_PER_PASS // len(buckets)).bit_length() - 1)
    shift = max(
        0, max(bucket.high - bucket.low for bucket in buckets).bit_length() - split_bits
    )
    histogram_df = df.groupBy(shiftright("key", shift)).agg(*_bucket_aggregates())
    return [KeyBucket(*row[1:]) for row in histogram_df.collect()], shift
