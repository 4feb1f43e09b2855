"""Finding benchmark passages in a corpus with an Aho-Corasick automaton.

Texts are normalised to words: runs of ASCII letters and digits and of any characters beyond ASCII, with A-Z in lower
case. Every window of consecutive words of a benchmark item is a pattern. Each Python worker builds the automaton once
and passes each of its documents through it once, so the corpus is never shuffled.

The automaton reads a word as one or two symbols instead of letter by letter. No two words are spelt alike, so every
match is exact, and several times as much benchmark fits into one automaton and so into one scan of the corpus.
"""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    xxhash64,
)

from forecourt.llm.expressions import (
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from forecourt.llm.sharding import compute_key_ranges, summarize_keys
from forecourt.llm.tasks import make_row_udf, configure_for_text
from forecourt.sources.scratch import materialize

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
# The same words in UTF-8: this table lowers A-Z and turns every byte between words into a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

# So many of the commonest words take one symbol. A node's edges are searched one by one, so there must be few.
_COMMON_WORDS = 64
# The symbol of all words that the benchmark lacks. No pattern holds it.
_UNKNOWN_WORD = "\x01"

_PASSAGES_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, passages {_PASSAGES_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 2**22,
) -> DataFrame:
    """Add to each document where it quotes the benchmark.

    ``item_texts`` are the benchmark's columns to look for, such as a question and an answer. One of fewer than
    ``window`` words is a single window. The new columns are ``n_words``; ``n_hit``, the words inside an occurrence of
    a window; ``items``, the sorted ids of the quoted items as strings; and ``passages``, the stretches of hit words,
    both as word numbers and as code points of the original text, from 0 and with exclusive ends.

    An automaton takes about 100 times the memory of its benchmark text, so it is given about ``automaton_bytes`` at
    most. A larger benchmark is searched block by block, with one scan of the corpus each and the same result.

    A null or empty text has no words: such a document is clean, and such an item matches nothing. Repeated documents
    each get their result. Items with the same id count as one, and a null id is listed as the empty string.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    configure_for_text(docs.sparkSession)
    text = text_or_empty(text_column).cast("binary")
    *other_blocks, last_block = _split_benchmark(
        benchmark, item_id, item_texts, automaton_bytes
    )
    if not other_blocks:
        return with_struct_fields(docs, _scan(last_block, window, text))

    # The findings of the other blocks are few. They are joined to their texts and folded in by the last scan.
    name = unique_column_name(docs, "earlier")
    found = reduce(
        DataFrame.union,
        (
            materialize(_find_matches_by_text(docs, block, window, text))
            for block in other_blocks
        ),
    )
    gathered = found.groupBy("digest").agg(
        *(flatten(collect_list(c)).alias(c) for c in ("items", "passages"))
    )
    earlier = col(name)
    joined = docs.join(
        materialize(gathered.select(struct("*").alias(name))),
        sha2(text, 256) == earlier["digest"],
        "left",
    )
    return with_struct_fields(
        joined, _scan(last_block, window, text, earlier["items"], earlier["passages"])
    ).drop(name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """The documents that quote no benchmark item, unchanged. The options are those of `find_contamination`."""
    packed = docs.select(struct("*").alias("document"), col(text_column).alias("text"))
    return (
        find_contamination(packed, benchmark, **options)
        .filter("n_hit = 0")
        .select("document.*")
    )


class _BenchmarkMatcher:
    """The automaton over one block of benchmark items."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int):
        counts = Counter(word for _, text in items for word in _words(text))
        self.spellings = {
            word: _spelling(rank) for rank, (word, _) in enumerate(counts.most_common())
        }
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # One entry per item and window. A pattern's value is its last entry, and each entry names the one before.
        self.owners = []
        self.lengths = array("i")
        self.previous = array("i")
        for item, text in items:
            spelt = self._spelt(_words(text))
            length = min(window, len(spelt))
            for pattern in {
                "".join(spelt[first : first + length])
                for first in range(len(spelt) - length + 1)
            } - {""}:
                self.previous.append(self.automaton.get(pattern, -1))
                self.automaton.add_word(pattern, len(self.owners))
                self.owners.append(item)
                self.lengths.append(length)
        self.automaton.make_automaton()

    def __call__(self, text: bytes, earlier_items=None, earlier_passages=None) -> tuple:
        words = _words(text)
        items, ranges = self._search(words)
        if earlier_items is not None:
            items.update(earlier_items)
            ranges += [
                (int(passage["first_word"]), int(passage["end_word"]))
                for passage in earlier_passages
            ]
        passages = _add_source_offsets(text, _merge_ranges(ranges)) if ranges else []
        return (
            len(words),
            sum(end - first for first, end, _, _ in passages),
            sorted(items),
            passages,
        )

    def _search(self, words: list[bytes]) -> tuple[set[str], list[tuple[int, int]]]:
        """The items with a window among the words, and the range of words that each occurrence covers."""
        spelt = self._spelt(words)
        matches = list(self.automaton.iter("".join(spelt))) if self.owners else []
        if not matches:
            return set(), []
        starts = [0, *accumulate(map(len, spelt))]
        ranges, items = [], set()
        for last_symbol, entry in matches:
            end = bisect_right(starts, last_symbol)
            ranges.append((end - self.lengths[entry], end))
        for entry in {entry for _, entry in matches}:
            while entry >= 0:
                items.add(self.owners[entry])
                entry = self.previous[entry]
        return items, ranges

    def _spelt(self, words: list[bytes]) -> list[str]:
        return list(map(self.spellings.get, words, repeat(_UNKNOWN_WORD)))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _spelling(rank: int) -> str:
    """Lone, first and second symbols come from ranges of their own, so a match starts and ends between words."""
    row, column = divmod(rank, _COMMON_WORDS)
    lone, first, second = (
        ord(_UNKNOWN_WORD) + 1 + kind * _COMMON_WORDS for kind in range(3)
    )
    return chr(first + column) + chr(second + row) if row else chr(lone + column)


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    return merged


def _add_source_offsets(
    text: bytes, ranges: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    return [(first, end, spans[first][0], spans[end - 1][1]) for first, end in ranges]


def _split_benchmark(
    benchmark: DataFrame, item_id: str, item_texts: Sequence[str], limit: int
) -> list[DataFrame]:
    """The benchmark's (id, text) pairs, in as few blocks of equal size as keep to ``limit`` bytes."""
    items = benchmark.select(
        coalesce(col(item_id).cast("string"), lit("")).alias("item"),
        explode(
            F.array(*(text_or_empty(name).cast("binary") for name in item_texts))
        ).alias("text"),
    )
    key = xxhash64("item", "text")
    size = octet_length("item") + octet_length("text") + 1
    sizes = items.select(key.alias("key"), size.alias("size"))
    whole = summarize_keys(sizes)
    ranges = compute_key_ranges(
        sizes, whole, max(1, math.ceil(whole.size / limit)), slack=0.01
    )
    return [
        items.filter(ranges.number(key) == number).distinct()
        for number in range(len(ranges))
    ]


def _scan(block: DataFrame, window: int, *columns: Column) -> Column:
    """The findings of one block, whose size `_blocks` has bounded."""
    items = [(item, bytes(text)) for item, text in block.collect()]
    shared = block.sparkSession.sparkContext.broadcast({"items": items})

    def scanner() -> _BenchmarkMatcher:
        # A worker keeps its copy of a broadcast value for as long as its tasks use it.
        if "scanner" not in shared.value:
            shared.value["scanner"] = _BenchmarkMatcher(shared.value["items"], window)
        return shared.value["scanner"]

    return make_row_udf(scanner, _CONTAMINATION_SCHEMA, *columns)


def _find_matches_by_text(
    docs: DataFrame, block: DataFrame, window: int, text: Column
) -> DataFrame:
    # Exploding, unlike a filter on the findings, is not planned as a second scan.
    hits = F.filter(
        F.array(_scan(block, window, text)), lambda found: found["n_hit"] > 0
    )
    found = docs.select(text.alias("text"), inline(hits))
    return found.select(
        sha2("text", 256).alias("digest"), "items", "passages"
    ).distinct()
