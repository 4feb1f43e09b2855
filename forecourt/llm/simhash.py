"""Near-duplicate detection using SimHash (Charikar, 2002) and a byte-position inverted index.

Two fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. The index keeps a posting
list of fingerprints for each (position, byte). Pairs that co-occur in enough posting lists become candidates, and
their exact Hamming distance is then verified.

A single index over the corpus would have only 2,048 posting lists, each growing with the corpus. The index is
therefore sharded on a few byte positions, chosen so that every matching pair shares a shard, and the remaining
positions are indexed within each shard. Fingerprints are deduplicated first, oversized shards are split without losing
matches, and each task emits only enough edges to preserve its connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
)

from forecourt.llm.components import connected_components, reduce_to_star_edges
from forecourt.llm.expressions import (
    document_key,
    long_array,
    text_or_empty,
    unique_column_name,
)
from forecourt.llm.tasks import make_row_udf, configure_for_text
from forecourt.sources.scratch import materialize

SHINGLE_SEED = 42
_FINGERPRINT_BYTES = 8
# Shards are batched until the sum of their squared sizes reaches this limit, which bounds task memory.
_PAIR_BATCH_SIZE = 2**19


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint from the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than one shingle is treated as a single
    shingle. A null text or one without words has the fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        if not words:
            return 0
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return make_row_udf(
        lambda: compute_fingerprint, "bigint", coalesce(text, lit("")).cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the id, bigint ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the lowest
    id in the document's connected component, including its own. Null and empty texts are linked like any others. Null
    ids sort last, so ``component_id`` is null only if every id in the component is null. Duplicate rows are preserved,
    and empty input returns an empty result.
    """
    groups = _with_canonical_keys(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return groups.select(
        col("document.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep only the row with the lowest id, unchanged, from each of the `near_duplicate_groups`.

    Ties between different texts are broken by the lower text hash, and exact duplicate rows are reduced to one.
    """
    groups = _with_canonical_keys(
        docs, id_column, text_column, shingle_words, max_distance
    )
    join_key = unique_column_name(docs, "document")
    canonical_df = materialize(
        groups.filter("document = leader")
        .select(col("leader").alias(join_key))
        .distinct()
    )
    # Match the materialized key's exact type so the join needs no cast and dropDuplicates can reuse its shuffle.
    keyed = docs.withColumn(
        join_key,
        document_key(id_column, text_column).cast(
            canonical_df.schema[join_key].dataType
        ),
    )
    return (
        keyed.join(canonical_df.hint("merge"), join_key)
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, shard_rows: int = 512
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct ``fingerprint`` values, with the same components as all matching pairs.

    Each shard sent to a task has at most ``shard_rows`` fingerprints. This limit affects only speed and memory.
    """
    if not 0 <= max_distance <= 6 or shard_rows < 2**max_distance:
        raise ValueError(
            "The distance must be from 0 to 6, and a shard must hold 2 ** distance fingerprints"
        )
    masks = _shard_masks(max_distance)
    entries = fingerprints.select(
        "fingerprint", explode(long_array(masks)).alias("byte_mask")
    )
    sharded_df = _split_oversized_shards(
        entries.withColumn("mask", col("byte_mask")), max_distance, shard_rows
    )
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard")
    return sorted_df.mapInArrow(
        lambda batches: _find_edges(batches, max_distance), "a bigint, b bigint"
    )


def _with_canonical_keys(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, with its group's canonical (lowest) key as ``leader``."""
    configure_for_text(docs.sparkSession)
    fingerprint = simhash(text_or_empty(text_column), shingle_words).alias(
        "fingerprint"
    )
    hashed_df = materialize(
        docs.select(document_key(id_column, text_column).alias("document"), fingerprint)
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )

    labels = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled_df = materialize(distinct_df.join(labels, "fingerprint"))
    min_keys_df = materialize(
        labeled_df.groupBy("label").agg(F.min("first").alias("lowest"))
    )
    remapped_df = labeled_df.join(min_keys_df, "label").select("fingerprint", "lowest")
    canonical_df = distinct_df.join(remapped_df, "fingerprint", "left").select(
        "fingerprint", coalesce("lowest", "first")
    )
    return hashed_df.join(
        materialize(canonical_df.toDF("fingerprint", "leader")), "fingerprint"
    )


def _shard_masks(max_distance: int) -> list[int]:
    """Return byte masks such that every matching pair is equal under at least one of them.

    By the pigeonhole principle, one half of the fingerprint has at most ``max_distance // 2`` differing bytes.
    """
    halves = range(_FINGERPRINT_BYTES // 2), range(
        _FINGERPRINT_BYTES // 2, _FINGERPRINT_BYTES
    )
    subsets = [
        subset
        for half in halves
        for subset in combinations(half, len(half) - max_distance // 2)
    ]
    masks = [
        bytes(0xFF * (position in subset) for position in range(_FINGERPRINT_BYTES))
        for subset in subsets
    ]
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


def _split_oversized_shards(
    entries: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Assign each entry a ``shard`` from its bits under ``mask``, extending the mask until no shard is oversized.

    The bits outside an oversized shard's mask are distributed round-robin into ``max_distance + 1`` bands. A matching
    pair is identical in at least one band, so it still shares one of the resulting sub-shards.
    """
    completed_dfs = []
    mask = col("mask")
    shard = xxhash64("byte_mask", mask, mask.bitwiseAND(col("fingerprint")))
    free_bits = F.filter(
        expr("transform(sequence(0, 63), n -> shiftleft(1L, n))"),
        lambda b: mask.bitwiseAND(b) == 0,
    )

    def extend_mask(band: Column) -> Column:
        band_bits = F.filter(free_bits, lambda _, i: i % (max_distance + 1) == band)
        return aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    while True:
        entries = entries.withColumn("shard", shard)
        counts_df = (
            entries.groupBy("shard", "mask").count().filter(col("count") > shard_rows)
        )
        extended_masks = transform(sequence(lit(0), lit(max_distance)), extend_mask)
        oversized_df = materialize(
            counts_df.select("shard", extended_masks.alias("wider"))
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, entries).select(
                "shard", "byte_mask", "fingerprint"
            )
        completed_dfs.append(entries.join(oversized_df, "shard", "left_anti"))
        entries = materialize(
            entries.join(oversized_df, "shard").select(
                "fingerprint", "byte_mask", explode("wider").alias("mask")
            )
        )


def _find_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for shard, byte_mask, fingerprint in _rebatch_by_shard(batches):
        left, right, counts = _count_shared_bytes(shard, byte_mask, fingerprint)
        is_candidate = (
            counts + np.bitwise_count(byte_mask[left].view(np.uint64)) // 8
            >= _FINGERPRINT_BYTES - max_distance
        )
        a = fingerprint[left[is_candidate]]
        b = fingerprint[right[is_candidate]]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        yield pa.record_batch(
            list(reduce_to_star_edges(a[is_match], b[is_match])), names=["a", "b"]
        )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch entries sorted by shard into matrices of complete shards, with one matrix row per input column."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        _, starts, sizes = np.unique(entries[0], return_index=True, return_counts=True)
        batch_ids = np.cumsum(sizes**2) // _PAIR_BATCH_SIZE
        *ready, pending = np.split(
            entries, np.union1d(starts[1:][np.diff(batch_ids) > 0], starts[-1:]), axis=1
        )
        yield from ready
    yield pending


def _count_shared_bytes(
    shard: np.ndarray, byte_mask: np.ndarray, fingerprint: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index pairs that co-occur in a posting list of their shard, and how many lists each pair shares."""
    pairs = []
    for shift in range(0, 8 * _FINGERPRINT_BYTES, 8):
        byte = (fingerprint >> shift) & 0xFF
        postings = np.flatnonzero((byte_mask >> shift) & 0xFF == 0)
        postings = postings[np.lexsort((byte[postings], shard[postings]))]
        # Posting lists are now contiguous. Pair each entry with the one ``gap`` positions ahead until its list ends.
        positions, gap = np.arange(len(postings) - 1), 1
        while positions.size:
            left = postings[positions]
            right = postings[positions + gap]
            same_list = (shard[left] == shard[right]) & (byte[left] == byte[right])
            pairs.append(left[same_list] * len(shard) + right[same_list])
            gap += 1
            positions = positions[same_list & (positions + gap < len(postings))]
    pair_ids, counts = np.unique(
        np.concatenate([np.empty(0, np.int64), *pairs]), return_counts=True
    )
    return *np.divmod(pair_ids, max(len(shard), 1)), counts
