import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error, when

from forecourt.llm.quality import (
    RULES,
    Formula,
    RuleEstimate,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from forecourt.sources.tables import load_table
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_native_plan,
    documents,
    generate_text,
    with_extra_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_rule_estimates(rule_names):
    return [RuleEstimate(name, 0.0, 1.0) for name in rule_names]


def brute_force_metrics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "ab ", "c#\n", "😀\t", "\n", " \n", "<>\r\n"]
    rows = (
        [(n, "".join(rng.choices(fragments, k=n))) for n in range(80)]
        + EDGE_CASE_ROWS
        + [(0, "on and " * 40_000)]
    )
    result_df = evaluate_quality(
        documents(spark, rows), report=METRIC_COLUMNS, plan=make_rule_estimates(RULES)
    )
    assert_native_plan(result_df)
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == brute_force_metrics(
            row.text or ""
        )


def test_each_rule_rejects_matching_document_regardless_of_rule_order(spark):
    # Synthetic, deliberately corrupted texts, keyed by the rule expected to reject them.
    texts_by_rule = {
        None: generate_text(0),
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(2, 20)} " * 3,
        "repeated_lines": generate_text(3) + "\nmenu" * 4,
        "odd_word_length": " ".join(word * 4 for word in generate_text(4).split()),
        "many_symbols": generate_text(5).replace(" ", "### "),
        "shouting": generate_text(6).upper(),
        "mostly_digits": " ".join(str(1000 + n) for n in range(60)),
    }
    docs_df = documents(spark, list(enumerate(texts_by_rule.values())))
    for rule_order in (list(RULES), list(RULES)[::-1]):
        result_rows = evaluate_quality(
            docs_df, plan=make_rule_estimates(rule_order)
        ).collect()
        assert {row.rejected_by: row.text for row in result_rows} == texts_by_rule
        assert [row.doc_id for row in result_rows if row.kept] == [0]


def test_rejection_short_circuits_later_rules(spark):
    raising_rule = Formula(
        ("n_words",), lambda n: when(n < 50, raise_error("reached")).otherwise(False)
    )
    rules = {"too_short": RULES["too_short"], "trap": raising_rule}
    docs_df = documents(spark, [(1, "short"), (2, generate_text(1))])
    assert collect_sorted_tuples(
        evaluate_quality(docs_df, rules, plan=make_rule_estimates(rules)).select(
            "doc_id", "kept"
        )
    ) == [(1, False), (2, True)]
    with pytest.raises(Exception, match="reached"):
        evaluate_quality(
            docs_df, rules, plan=make_rule_estimates(["trap", "too_short"])
        ).collect()
    with pytest.raises(ValueError, match="other rules"):
        evaluate_quality(docs_df, plan=make_rule_estimates(rules))


def test_orders_rules_by_rejection_rate_per_cost(spark):
    estimates = [
        RuleEstimate("idle", 0, 0.1),
        RuleEstimate("dear", 0.6, 6),
        RuleEstimate("cheap", 0.2, 1),
    ]
    assert [estimate.rule for estimate in order_rules(estimates)] == [
        "cheap",
        "dear",
        "idle",
    ]
    docs_df = documents(
        spark,
        [
            (n, generate_text(n).upper() if n % 4 == 0 else generate_text(n))
            for n in range(40)
        ],
    )
    first, *others = plan_cascade(docs_df)
    assert (first.rule, first.rejected) == ("shouting", 0.25) and not any(
        other.rejected for other in others
    )


def test_drop_low_quality_preserves_columns_and_duplicates_and_handles_empty_input(
    spark,
):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "kept", "words", "result"
    )
    filtered_df = drop_low_quality(docs_df, plan=make_rule_estimates(RULES))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [
        (None,),
        (4,),
        (4,),
        (5,),
        (5,),
        (6,),
        (8,),
    ]
    assert_extra_columns_preserved(filtered_df, "kept", "words", "result")
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_filter_results_agree_with_quality_labels(spark, medium_dir):
    labelled_df = load_table(spark, medium_dir, "documents").join(
        load_table(spark, medium_dir, "labels"), "doc_id"
    )
    result_rows = evaluate_quality(
        labelled_df, report=["n_words"], plan=make_rule_estimates(RULES)
    ).collect()
    label_matches = [
        row.kept == bool(row.quality) for row in result_rows if row.n_words >= 50
    ]
    assert len(label_matches) > 100 and sum(label_matches) >= 0.97 * len(label_matches)
