"""Deduplicate repeated runs of lines and words using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. Each text is tokenized into lines and, separately, into words. In each sliding window, the line or n-gram with the
   lowest hash is the fingerprint. Identical windows select the same one, so any repeated run at least one window
   long is guaranteed to share a fingerprint.
2. Windows that select the same position form a segment. Segments with a unique fingerprint are filtered out.
3. Among identical segments, the first occurrence is kept and later ones are deleted.
4. When different segments share a fingerprint, the match is extended in both directions, one line or word at a time,
   by comparing their windows. Overlapping windows chain together to cover a repeated run of any length.
5. Boilerplate is often shorter than a run, so each line of several words is also treated as its own window. Its later
   occurrences are deleted if its exact document frequency is high.

Occurrences are compared only with the first occurrence of the same content, never pairwise, so a footer on every page
costs no more than the same number of distinct lines. Texts are shuffled only to extend matches and to remove them.
Both sides of every join grow with the corpus, so no join relies on a broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    inline_outer,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from forecourt.llm.expressions import document_key, text_or_empty, unique_column_name
from forecourt.llm.tasks import make_row_udf, configure_for_text
from forecourt.sources.scratch import materialize

# A span is bit-packed into one integer: its first and last unit (word or non-blank line), then its rule index.
_UNIT_BITS, _RULE_BITS = 30, 3
_SPAN_SCHEMA = "span bigint, content bigint"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32


def delete_repeated_runs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 3,
    min_words: int = 50,
    removed_column: str = "removed_lines",
    boilerplate_words: int = 3,
    boilerplate_documents: int = 20,
) -> DataFrame:
    """Delete duplicate runs of at least ``min_lines`` lines or ``min_words`` words, keeping the first occurrence.

    A single duplicate line is also deleted if it is boilerplate: it has at least ``boilerplate_words`` words and
    appears in at least ``boilerplate_documents`` documents across the whole input.

    Occurrences are ordered by document id, then by position in the document. Runs are compared by 64-bit hash,
    ignoring leading and trailing whitespace for lines and all separating whitespace for words. A run of words may
    start and end mid-line, in which case the rest of the line is kept. Blank lines neither count towards a run nor
    interrupt it, and are deleted with a run that encloses them. The text column is overwritten, and
    ``removed_column`` lists the zero-based numbers of the lines that were removed entirely.

    Every row is returned, even if all of its text is deleted. Null and empty texts are unchanged. Null ids sort last,
    and different texts with the same id are ordered by hash. Duplicate rows count as one document and all get the
    same result. Empty input gives empty output.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word")
    configure_for_text(docs.sparkSession)
    rules = [
        _SingleLineRule(False, 1, boilerplate_words),
        *_build_window_rules(False, min_lines),
        *_build_window_rules(True, min_words),
    ]
    is_single_line = col("span") % 2**_RULE_BITS == 0
    key = document_key(id_column, text_column)
    text = text_or_empty(text_column).cast("binary")
    temp_struct = col(temp_column := unique_column_name(docs, "found"))

    def join_spans(spans: DataFrame, how: str) -> DataFrame:
        # Lead with a hash, because Spark sorts much faster on a numeric first key than on a struct.
        spans_by_doc = spans.groupBy(xxhash64("document"), "document").agg(
            collect_set("span").alias("spans")
        )
        span_structs = materialize(
            spans_by_doc.select(struct("document", "spans").alias(temp_column))
        )
        return docs.join(
            span_structs.hint("merge"), key == temp_struct["document"], how
        )

    @arrow_udf(f"array<struct<{_SPAN_SCHEMA}, fingerprint bigint>>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return _fingerprint_segments(rules, texts.to_pylist())

    @arrow_udf(f"array<struct<{_SPAN_SCHEMA}>>")
    def windows_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _extract_windows(rules, texts.to_pylist(), spans)

    def explode_spans(df: DataFrame, spans: Column) -> DataFrame:
        # Compute the key first. In the same select as the generator, it would rehash the whole text for every span.
        spans_by_doc = df.select(key.alias("document"), spans.alias("spans"))
        return materialize(spans_by_doc.select("document", inline_outer("spans")))

    segments = explode_spans(docs, fingerprint_udf(text))
    frequent_lines = _filter_by_min_count(
        segments.filter(is_single_line).drop("fingerprint"), boilerplate_documents
    )
    line_stats = _first_occurrences(
        frequent_lines, count_distinct("document").alias("documents")
    )
    boilerplate = materialize(
        line_stats.filter(col("documents") >= boilerplate_documents)
    )
    matched_segments = _find_fingerprint_matches(segments.filter(~is_single_line))
    first_segments = materialize(
        _first_occurrences(matched_segments, bool_or("varied").alias("varied"))
    )

    partial_matches = join_spans(
        first_segments.filter("varied").select("earliest.*"), "inner"
    )
    windows = explode_spans(partial_matches, windows_udf(text, temp_struct["spans"]))
    repeated_windows = materialize(_first_occurrences(windows).filter("count > 1"))
    duplicates = (
        _later_occurrences(frequent_lines, boilerplate)
        .union(_later_occurrences(matched_segments, first_segments))
        .union(_later_occurrences(windows, repeated_windows))
    )

    affected_text = when(temp_struct.isNotNull(), text)
    deduplicated = make_row_udf(
        lambda: partial(_remove_spans, rules),
        "text binary, lines array<int>",
        affected_text,
        temp_struct["spans"],
    )
    output_columns = {
        text_column: coalesce(temp_struct["text"].cast("string"), col(text_column)),
        removed_column: temp_struct["lines"],
    }
    # The explode blocks predicate pushdown, so a downstream filter on the new text cannot evaluate the UDF twice.
    return (
        join_spans(duplicates, "left")
        .withColumn(temp_column, explode(array(deduplicated)))
        .withColumns(output_columns)
        .drop(temp_column)
    )


@dataclass(frozen=True)
class _WindowRule:
    """Defines a sliding window of ``length`` consecutive units, which are either words or non-blank lines."""

    by_word: bool
    length: int

    def stretches(
        self, texts: Sequence[bytes], hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first unit, last unit and fingerprint of each segment.

        A segment covers the windows that select the same minimum-hash n-gram. Ties go to the leftmost n-gram.
        """
        window_starts = _expand_ranges(
            starts[:-1], np.maximum(np.diff(starts) - self.length + 1, 0)
        )
        # Longer n-grams match by chance less often, but leave fewer candidates per window.
        ngram_size = max(1, self.length // 3)
        prefix_sums = np.insert(hashes.cumsum(), 0, 0)
        ngram_hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        rolling_min = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.length - ngram_size + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        min_positions = (rolling_min[window_starts] & 2**32 - 1).astype(np.int64)
        first_windows = np.flatnonzero(np.diff(min_positions, prepend=-1))
        window_counts = np.diff(first_windows, append=len(min_positions))
        return (
            window_starts[first_windows],
            window_starts[first_windows] + window_counts + self.length - 2,
            ngram_hashes[min_positions[first_windows]],
        )


@dataclass(frozen=True)
class _SingleLineRule(_WindowRule):
    """Treats each line of at least ``words`` words as a window. Lines match by content, so need no fingerprint."""

    words: int

    def stretches(
        self, texts: Sequence[bytes], hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        word_counts = [
            len(line.split(None, self.words - 1))
            for text in texts
            for line in _non_blank_lines(text)
        ]
        line_indices = np.flatnonzero(np.array(word_counts) >= self.words)
        return line_indices, line_indices, np.zeros(len(line_indices), np.uint64)


def _build_window_rules(by_word: bool, length: int) -> list[_WindowRule]:
    """Build the rules for a minimum run length, adding a two-unit window if the length is 1.

    Windows must be able to overlap, or a run would not chain across the blank lines between them.
    """
    return [_WindowRule(by_word, size) for size in sorted({length, max(length, 2)})]


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - counts.cumsum() + counts, counts) + np.arange(
        counts.sum()
    )


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, ...]:
    return spans % 2**_RULE_BITS, *np.divmod(spans >> _RULE_BITS, 2**_UNIT_BITS)


def _build_span_records(
    rule_index: int,
    hashes: np.ndarray,
    starts: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> list:
    """Return each run's text index, packed span and content hash. The hash is seeded per rule to keep rules apart."""
    content_hashes = np.full(len(first), rule_index, np.uint64)
    lengths = last - first + 1
    for offset in range(lengths.max(initial=0)):
        mixed = (
            content_hashes ^ hashes.take(first + offset, mode="clip")
        ) * _HASH_MULTIPLIER
        content_hashes = np.where(offset < lengths, mixed ^ mixed >> 29, content_hashes)
    text_indices = np.searchsorted(starts, first, "right") - 1
    return [
        text_indices,
        (first - starts[text_indices] << _UNIT_BITS | last - starts[text_indices])
        << _RULE_BITS
        | rule_index,
        content_hashes,
    ]


def _group_by_text(
    num_texts: int, records: Sequence[Sequence[np.ndarray]], *field_names: str
) -> pa.Array:
    text_indices, *columns = map(np.concatenate, zip(*records))
    order = text_indices.argsort(kind="stable")
    structs = pa.StructArray.from_arrays(
        [column[order].view(np.int64) for column in columns], field_names
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[order], np.arange(num_texts + 1)), structs
    )


def _non_blank_lines(text: bytes) -> list[bytes]:
    return list(filter(None, map(bytes.strip, text.split(b"\n"))))


def _hash_lines(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, lines), np.uint64, len(lines))
        for lines in map(_non_blank_lines, texts)
    ]
    return np.concatenate(hashes), np.cumsum([0, *map(len, hashes)])


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash all words with vectorized operations, eight bytes at a time. Only very long words are hashed one by one."""
    joined = b" ".join([b"", *texts, b" " * 8])
    byte_values = np.frombuffer(joined, np.uint8)
    is_space = (byte_values == 32) | (byte_values >= 9) & (byte_values <= 13)
    starts, ends = (np.flatnonzero(np.diff(is_space)) + 1).reshape(-1, 2).T
    chunks = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    lengths = ends - starts
    hashes, pending = lengths.view(np.uint64) * _HASH_MULTIPLIER, slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bytes = np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        mixed = hashes[pending] ^ chunks[starts[pending] + offset] << (
            excess_bytes << 3
        )
        for shift in (32, 29):
            mixed = (mixed ^ mixed >> shift) * _HASH_MULTIPLIER
        hashes[pending], pending = mixed ^ mixed >> 32, np.flatnonzero(
            lengths > offset + 8
        )
    hashes[pending] = np.array(
        [xxh3_64_intdigest(joined[starts[i] : ends[i]]) for i in pending], np.uint64
    )
    return hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def _hash_units(
    rules: Sequence[_WindowRule], texts: Sequence[bytes]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, per rule, the concatenated unit hashes of all texts, and each text's start offset plus the final end."""
    lines = _hash_lines(texts)
    words = _hash_words(texts)
    return [words if rule.by_word else lines for rule in rules]


def _fingerprint_segments(
    rules: Sequence[_WindowRule], texts: Sequence[bytes]
) -> pa.Array:
    """Return the segments of each text with their fingerprints."""
    records = []
    for rule_index, (rule, units) in enumerate(zip(rules, _hash_units(rules, texts))):
        first, last, fingerprint = rule.stretches(texts, *units)
        records.append(
            [*_build_span_records(rule_index, *units, first, last), fingerprint]
        )
    return _group_by_text(len(texts), records, "span", "content", "fingerprint")


def _extract_windows(
    rules: Sequence[_WindowRule], texts: Sequence[bytes], spans: pa.Array
) -> pa.Array:
    """Return every window within the given spans of each text."""
    text_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    (rule_indices, first, last), records = _unpack_spans(spans.flatten().to_numpy()), []
    for rule_index, (rule, (hashes, starts)) in enumerate(
        zip(rules, _hash_units(rules, texts))
    ):
        window_starts = _expand_ranges(
            starts[text_indices] + first,
            np.where(rule_indices == rule_index, last - first - rule.length + 2, 0),
        )
        records.append(
            _build_span_records(
                rule_index,
                hashes,
                starts,
                window_starts,
                window_starts + rule.length - 1,
            )
        )
    return _group_by_text(len(texts), records, "span", "content")


def _filter_by_min_count(spans: DataFrame, min_count: int) -> DataFrame:
    """Keep the spans whose content hash occurs at least ``min_count`` times."""
    frequent_hashes = materialize(
        spans.groupBy("content").count().filter(col("count") >= min_count).drop("count")
    )
    return materialize(spans.join(frequent_hashes, "content"))


def _find_fingerprint_matches(segments: DataFrame) -> DataFrame:
    """Return the segments that share a fingerprint. ``varied`` flags fingerprints whose segments differ in content."""
    varied = (F.min("content") != F.max("content")).alias("varied")
    fingerprint_counts = segments.groupBy("fingerprint").agg(
        F.count("*").alias("count"), varied
    )
    shared_fingerprints = materialize(
        fingerprint_counts.filter("count > 1").drop("count")
    )
    return materialize(
        segments.join(shared_fingerprints.hint("merge"), "fingerprint").drop(
            "fingerprint"
        )
    )


def _span_position() -> Column:
    return struct("document", "span")


def _first_occurrences(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``earliest`` position, the ``count`` and any extra aggregates for each content hash."""
    grouped = spans.groupBy("content")
    return grouped.agg(
        F.min(_span_position()).alias("earliest"),
        F.count("*").alias("count"),
        *extra_aggs,
    )


def _later_occurrences(spans: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the spans that come after the first occurrence of their content hash."""
    repeated = spans.join(
        first_occurrences.filter("count > 1").hint("merge"), "content"
    )
    return repeated.filter(_span_position() > col("earliest")).select(
        "document", "span"
    )


def _remove_spans(
    rules: Sequence[_WindowRule], text: bytes | None, spans: np.ndarray | None
) -> tuple[bytes | None, list[int]]:
    """Return the text with the given spans removed, and the numbers of the lines that were removed entirely."""
    if text is None:
        return None, []
    lines = text.split(b"\n")
    word_counts = list(map(len, map(bytes.split, lines)))
    word_offsets = [0, *accumulate(word_counts)]
    non_blank_indices = [i for i, count in enumerate(word_counts) if count]
    word_removed = bytearray(word_offsets[-1] + 1)
    gap_removed = bytearray(word_offsets[-1] + 1)
    for rule_index, first, last in zip(
        *(field.tolist() for field in _unpack_spans(spans))
    ):
        if not rules[rule_index].by_word:
            first = word_offsets[non_blank_indices[first]]
            last = word_offsets[non_blank_indices[last] + 1] - 1
        word_removed[first] = 1
        word_removed[first + 1 : last + 1] = gap_removed[first + 1 : last + 1] = (
            b"\1" * (last - first)
        )

    kept_lines, removed_line_numbers = [], []
    for line_number, (line, start, end) in enumerate(
        zip(lines, word_offsets, word_offsets[1:])
    ):
        num_removed = word_removed.count(1, start, end)
        if num_removed == end - start if start < end else gap_removed[start]:
            removed_line_numbers.append(line_number)
        else:
            kept_lines.append(
                _remove_words(line, word_removed[start:end]) if num_removed else line
            )
    return b"\n".join(kept_lines), removed_line_numbers


def _remove_words(line: bytes, removal_mask: bytearray) -> bytes:
    """Remove each masked word and the whitespace after it, preserving the line's leading and trailing whitespace."""
    remaining = b"".join(
        word
        for word, is_removed in zip(re.findall(rb"\S+\s*", line), removal_mask)
        if not is_removed
    )
    return line[: -len(line.lstrip())] + remaining.rstrip() + line[len(line.rstrip()) :]
