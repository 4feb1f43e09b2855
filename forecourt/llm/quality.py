"""Quality rules as a short-circuit cascade, in DataFrame operations only.

Each rule is timed on a sample of the corpus, and the rules are ordered by how many documents they reject per second.
They then become one nested conditional. A document leaves it at the first rule that it breaks, and a measure is taken
only when a rule that needs it is reached. The order decides the speed, and never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.expressions import let, text_or_empty, with_struct_fields

# Differences in time below this many seconds are noise.
_TIMER_NOISE_SECONDS = 0.005


@dataclass(frozen=True)
class Formula:
    """An expression over ``text`` or over measures of it, which are named in ``inputs``."""

    inputs: tuple[str, ...]
    apply: Callable[..., Column]


@dataclass(frozen=True)
class RuleEstimate:
    """The share of a sample that a rule rejects on its own, and the seconds that it needs for the sample."""

    rule: str
    rejected: float
    seconds: float


def _count_characters(members: str) -> Formula:
    return Formula(
        ("text",),
        lambda text: length(regexp_replace(text, f"[^{members}]+", "")).cast("bigint"),
    )


def _count(array: Column) -> Column:
    return size(array).cast("bigint")


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more. Windows are compared by 64-bit hash."""

    def covered(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return (get(ordered, i - 1)["hash"] == window["hash"]) | (
                get(ordered, i + 1)["hash"] == window["hash"]
            )

        places = transform(
            F.filter(ordered, has_twin),
            lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2),
        )
        return _count(array_distinct(flatten(places)))

    def repeated(hashes: Column) -> Column:
        ordered = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("at"))
            )
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), let(ordered, covered)
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - 3)
    hashes = transform(starts, lambda i: xxhash64(words[i], words[i + 1], words[i + 2]))
    return when(size(words) > 3, let(hashes, repeated)).otherwise(0)


# Words are runs of anything but ASCII white space. Only lines that hold a word count as lines.
MEASURES = {
    "words": Formula(("text",), lambda text: regexp_extract_all(text, lit(r"\S+"), 0)),
    "lines": Formula(
        ("text",),
        lambda text: F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
    ),
    "n_words": Formula(("words",), _count),
    "n_lines": Formula(("lines",), _count),
    "word_chars": Formula(
        ("words",), lambda words: length(concat_ws("", words)).cast("bigint")
    ),
    "n_symbols": _count_characters("#*$%&|<>"),
    "n_capitals": _count_characters(r"\p{Lu}"),
    "n_digits": _count_characters("0-9"),
    "n_dup_lines": Formula(
        ("lines",), lambda lines: _count(lines) - _count(array_distinct(lines))
    ),
    "n_repeat_words": Formula(("words",), _count_words_in_repeated_trigrams),
}

# Each rule is true for the documents that it rejects.
RULES = {
    "too_short": Formula(("n_words",), lambda n: n < 50),
    "repeated_phrases": Formula(
        ("n_repeat_words", "n_words"), lambda repeated, n: 2 * repeated > n
    ),
    "repeated_lines": Formula(
        ("n_dup_lines", "n_lines"), lambda repeated, n: 2 * repeated > n
    ),
    "odd_word_length": Formula(
        ("word_chars", "n_words"), lambda chars, n: ~chars.between(3 * n, 12 * n)
    ),
    "many_symbols": Formula(
        ("n_symbols", "n_words"), lambda symbols, n: 10 * symbols > n
    ),
    "shouting": Formula(
        ("n_capitals", "word_chars"), lambda capitals, chars: 5 * capitals > 2 * chars
    ),
    "mostly_digits": Formula(
        ("n_digits", "word_chars"), lambda digits, chars: 2 * digits > chars
    ),
}


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    text_column: str = "text",
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Try each rule on a uniform sample of about ``sample_rows`` documents, and order them by rejection per cost."""
    texts = docs.select(text_or_empty(text_column).alias("text"))
    sample = texts.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    # Few tasks, so that the time goes into the rule and not into scheduling.
    sample = sample.repartition(4).persist()

    def trial(rejects: Column) -> tuple[float, float]:
        share = sample.agg(avg(rejects.cast("int")))
        started = time.perf_counter()
        return share.collect()[0][0] or 0.0, time.perf_counter() - started

    try:
        sample.count()
        _, overhead = trial(octet_length("text") == 0)
        alone = {
            name: _first_failed_rule([(name, rule)], _initial_measures("text"))
            for name, rule in rules.items()
        }
        trials = {name: trial(broken.isNotNull()) for name, broken in alone.items()}
    finally:
        sample.unpersist()
    return order_rules(
        [
            RuleEstimate(name, share, max(seconds - overhead, _TIMER_NOISE_SECONDS))
            for name, (share, seconds) in trials.items()
        ]
    )


def order_rules(estimates: Sequence[RuleEstimate]) -> list[RuleEstimate]:
    """Most rejections per second first, and among equals the cheapest."""
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejected / estimate.seconds, estimate.seconds),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    text_column: str = "text",
    report: Sequence[str] = (),
    plan: Sequence[RuleEstimate] | None = None,
) -> DataFrame:
    """Add ``kept``, and in ``rejected_by`` the first rule of the cascade that a document breaks.

    The measures named in ``report`` are taken for every document and added as columns. A ``plan`` from an earlier
    call of `plan_cascade` saves the sampling, and makes ``rejected_by`` repeatable where several rules are broken.

    A null text is judged as an empty one, whose measures are all 0. A rule that evaluates to null rejects nothing.
    Each row is judged on its own, whole text, so repeated rows get the same verdict and an empty table stays empty.
    """
    plan = plan_cascade(docs, rules, text_column) if plan is None else plan
    if sorted(estimate.rule for estimate in plan) != sorted(rules):
        raise ValueError("The plan was made for other rules")
    cascade = [(estimate.rule, rules[estimate.rule]) for estimate in plan]

    def verdict(known: dict[str, Column]) -> Column:
        reported = [known[name].alias(name) for name in report]
        return let(
            _first_failed_rule(cascade, known),
            lambda rule: struct(
                *reported, rule.alias("rejected_by"), rule.isNull().alias("kept")
            ),
        )

    return with_struct_fields(
        docs, _with_measures(report, _initial_measures(text_column), verdict)
    )


def drop_low_quality(
    docs: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """The documents that break no rule, unchanged. The options are those of `judge_quality`."""
    packed = docs.select(struct("*").alias("document"), col(text_column).alias("text"))
    # A plain filter would gain a null check, which runs the cascade a second time.
    return (
        evaluate_quality(packed, **options)
        .filter(col("kept").eqNullSafe(True))
        .select("document.*")
    )


def _initial_measures(text_column: str) -> dict[str, Column]:
    return {"text": text_or_empty(text_column)}


def _with_measures(
    names: Sequence[str],
    known: dict[str, Column],
    then: Callable[[dict[str, Column]], Column],
) -> Column:
    """Take those of the measures that are not yet known, each once, and go on with all that is known then."""
    missing = next((name for name in names if name not in known), None)
    if missing is None:
        return then(known)
    measure = MEASURES[missing]

    def take(ready: dict[str, Column]) -> Column:
        value = measure.apply(*(ready[name] for name in measure.inputs))
        return let(
            value, lambda taken: _with_measures(names, {**ready, missing: taken}, then)
        )

    return _with_measures(measure.inputs, known, take)


def _first_failed_rule(
    cascade: Sequence[tuple[str, Formula]], known: dict[str, Column]
) -> Column:
    if not cascade:
        return lit(None).cast("string")
    (name, rule), *later = cascade

    def decide(ready: dict[str, Column]) -> Column:
        broken = rule.apply(*(ready[measure] for measure in rule.inputs))
        return when(broken, name).otherwise(_first_failed_rule(later, ready))

    return _with_measures(rule.inputs, known, decide)
