"""Build a global capture index over many archives, ordered by URL key and timestamp, using an external merge sort.

Each task sorts its captures into runs of CDXJ lines and range-partitions them at shared splitters. The segments of
each key range are shuffled to one task, which merges them with a loser tree without re-sorting. Splitters can fall
between two captures of the same URL, so a heavily skewed URL is merged across multiple tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from forecourt.llm.expressions import URL_HOST_PATTERN, let, long_array, url_host
from forecourt.llm.tasks import (
    chunk_by_weight,
    map_partitions,
    shuffle_partitions,
    configure_for_text,
)
from forecourt.sources.scratch import materialize

_SAMPLES_PER_RANGE = 20


def url_key(url: Column) -> Column:
    """A key under which a site's pages sort together: ``http://www.Example.com/a?z&b#c`` is ``com,example)/a?b&z``.

    Scheme, default port, fragment, case and the order of the query do not count. A null or empty URL has the key ``-``.
    """
    normalized_url = regexp_replace(
        lower(substring_index(url, "#", 1)), r"[\x00-\x20]", "%20"
    )
    host = array_join(
        reverse(
            split(regexp_replace(url_host(normalized_url), r"^www\d*\.", ""), r"\.")
        ),
        ",",
    )
    suffix = regexp_replace(
        normalized_url, rf"{URL_HOST_PATTERN}(?::(?:80|443)(?!\d))?", ""
    )
    port, path, query = (
        regexp_extract(suffix, r"(?s)^((?::\d+)?)/?([^?]*)\??(.*)", group)
        for group in (1, 2, 3)
    )
    sorted_query = when(query != "", array_join(sort_array(split(query, "&")), "&"))
    key = concat_ws("?", concat(host, port, lit(")/"), path), sorted_query)
    return (
        when(url_host(normalized_url) != "", key)
        .when(normalized_url != "", normalized_url)
        .otherwise("-")
    )


def build_capture_index(
    records: DataFrame, range_rows: int = 250_000, run_bytes: int = 2**25
) -> DataFrame:
    """Index records with ``record_id``, ``url`` and ISO ``date`` columns, such as the output of `read_archives`.

    Adds ``url_key``, a 14-digit ``timestamp``, the zero-based global ``rank`` and the zero-based ``capture_no`` within
    each URL key. Each task merges up to roughly ``range_rows`` captures. Drop payload columns before calling.

    Ties on key and timestamp are broken by record id. Null URLs share one key, null dates sort first, duplicate
    records get consecutive ranks, and empty input produces empty output.
    """
    spark = configure_for_text(records.sparkSession)
    record = struct(
        "record_id", *(f"`{name}`" for name in records.columns if name != "record_id")
    )
    timestamp = rpad(regexp_replace(coalesce("date", lit("")), "[^0-9]", ""), 14, "0")
    line = concat_ws(" ", url_key(col("url")), timestamp, to_json(record))
    lines_df = materialize(records.select(line.alias("line")))

    num_rows = lines_df.count()
    num_ranges = max(shuffle_partitions(spark), math.ceil(num_rows / range_rows))
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(num_rows, 1))
    prefixes_df = lines_df.sample(fraction, seed=0).select(
        substring_index("line", '","', 1).alias("up_to_record_id")
    )
    sample = sorted(prefix for (prefix,) in prefixes_df.collect())
    splitters = (
        [
            sample[len(sample) * range_id // num_ranges]
            for range_id in range(1, num_ranges)
        ]
        if sample
        else []
    )
    segments_df = map_partitions(
        lines_df,
        partial(_build_sorted_runs, splitters, run_bytes),
        "range int, lines string",
    )
    partitioned_df = segments_df.repartitionById(num_ranges, col("range"))
    merged_df = materialize(
        map_partitions(
            partitioned_df, _merge_range, "range int, place bigint, line string"
        )
    )

    range_counts = dict(merged_df.groupBy("range").count().collect())
    rank_offsets = long_array(
        [
            0,
            *accumulate(
                range_counts.get(range_id, 0) for range_id in range(num_ranges)
            ),
        ]
    )
    fields = split("line", " ", 3)
    index_df = merged_df.select(
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        (rank_offsets[col("range")] + col("place")).alias("rank"),
        fields[2].alias("record"),
    )
    first_ranks_df = (
        index_df.groupBy("url_key")
        .agg(F.min("rank").alias("first"), count("*").alias("count"))
        .filter("count > 1")
    )
    joined_df = index_df.join(materialize(first_ranks_df), "url_key", "left")

    def add_index_fields(entry: Column) -> Column:
        for name in ("url_key", "timestamp", "rank"):
            entry = entry.withField(name, col(name))
        return entry.withField("capture_no", col("rank") - coalesce("first", "rank"))

    return joined_df.select(
        let(from_json("record", records.schema), add_index_fields).alias("entry")
    ).select("entry.*")


def merge_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """K-way merge sorted runs using a loser tree, with one comparison per level (Knuth, TAOCP 5.4.1).

    Each internal node stores the run that lost its comparison. When the winning run advances, only its leaf-to-root
    path is recomputed.
    """
    iterators = [iter(run) for run in runs] or [iter(())]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _build_sorted_runs(
    splitters: list[str], run_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for run in chunk_by_weight((line for (line,) in rows), len, run_bytes):
        for range_id, segment in groupby(sorted(run), partial(bisect_right, splitters)):
            yield range_id, "\n".join(segment)


def _merge_range(rows: Iterator[tuple]) -> Iterator[tuple]:
    for range_id, segments in groupby(rows, itemgetter(0)):
        for position, line in enumerate(
            merge_runs([lines.split("\n") for _, lines in segments])
        ):
            yield range_id, position, line
