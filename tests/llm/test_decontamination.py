import random
import re

import pytest

from forecourt.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def brute_force_overlap(text, items, window):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("automaton_bytes", [2**20, 200])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(1)

    def generate_random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "ab", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(num_words)
        )

    items = [(n, generate_random_text(rng.randint(3, 12))) for n in range(14)]
    items += [(3, "ÉCOLE, straße"), (None, "one"), (20, None), (21, "?!"), items[0]]
    rows = [
        (n, generate_random_text(rng.randint(0, 150))) for n in range(100, 140)
    ] + EDGE_CASE_ROWS
    result_rows = find_contamination(
        documents(spark, rows),
        make_df(spark, ITEM_SCHEMA, items),
        window=4,
        automaton_bytes=automaton_bytes,
    ).collect()
    assert len(result_rows) == len(rows) and 20 < sum(
        row.n_hit > 0 for row in result_rows
    ) < len(rows)
    for row in result_rows:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force_overlap(
            row.text, items, 4
        )


@pytest.mark.parametrize("window", [1, 2, 10])
def test_rare_words_do_not_collide(spark, window):
    rng = random.Random(window)
    vocabulary = [f"w{n}" for n in range(900)]
    items = [
        (n, " ".join(rng.choices(vocabulary[:600], k=rng.randint(1, 25))))
        for n in range(60)
    ]
    rows = [
        (
            n,
            " ".join(
                [
                    *rng.choices(vocabulary, k=40),
                    rng.choice(items)[1][n % 7 :],
                    *vocabulary[n::200],
                ]
            ),
        )
        for n in range(60)
    ]
    result_rows = find_contamination(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items), window=window
    ).collect()
    assert (
        len(result_rows) == len(rows) and sum(row.n_hit > 0 for row in result_rows) > 30
    )
    for row in result_rows:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force_overlap(
            row.text, items, window
        )


def test_passage_offsets_index_original_text_for_questions_and_answers(spark):
    benchmark_df = make_df(
        spark,
        "id string, question string, answer string",
        [("q", "who wrote Émile", "Rousseau did")],
    )
    docs_df = documents(
        spark, [(1, "😀 So... WHO -- wrote  Émile? Well: rousseau, did he?")]
    )
    row = find_contamination(
        docs_df, benchmark_df, item_id="id", item_texts=["question", "answer"]
    ).first()
    assert [row.text[p.start : p.end] for p in row.passages] == [
        "WHO -- wrote  Émile",
        "rousseau, did",
    ]


def test_drop_contaminated_filters_in_single_pass_and_preserves_columns(spark):
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, generate_text("test", 30))])
    nine_words = " ".join(generate_text("test", 30).split()[:9])
    rows = [
        (1, f"{generate_text(1)} {generate_text('test', 30).upper()}."),
        (2, f"{generate_text(2)} {nine_words}"),
        (3, None),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "n_hit", "result", "document")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df.select("doc_id")
    ) == [(2,), (3,)]
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert_extra_columns_preserved(clean_df, "n_hit", "result", "document")


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_sorted_tuples(result_df) == [(1, "a b", 2, 0, [], [])]
