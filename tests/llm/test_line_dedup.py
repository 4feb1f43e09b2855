import random
import re
from collections import Counter

import pytest

from forecourt.llm.line_dedup import (
    _hash_words,
    _WindowRule,
    _SingleLineRule,
    _fingerprint_segments,
    delete_repeated_runs,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)

WORD_PATTERN = re.compile(r"(\S+)\s*", re.ASCII)


def brute_force_dedup(
    rows, min_lines, min_words, boilerplate_words=3, boilerplate_documents=20
):
    """Deduplicate runs of lines and words by direct comparison with all earlier runs, without fingerprinting."""
    seen_line_runs = set()
    seen_word_runs = set()
    results = []
    doc_frequency = Counter(
        line for _, text in set(rows) for line in set(map(str.strip, text.split("\n")))
    )
    frequent_lines = {
        (line,) for line, n in doc_frequency.items() if n >= boilerplate_documents
    }
    boilerplate = {
        run for run in frequent_lines if len(run[0].split()) >= boilerplate_words
    }
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_line_nos = [
            line_no for line_no, line in enumerate(lines) if line.strip()
        ]
        deleted_lines, deleted_words = set(), set()
        for first in range(len(nonblank_line_nos)):
            for last in range(first, len(nonblank_line_nos)):
                run = tuple(
                    lines[line_no].strip()
                    for line_no in nonblank_line_nos[first : last + 1]
                )
                is_long = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if run in seen_line_runs and (is_long or run in boilerplate):
                    deleted_lines.update(
                        range(nonblank_line_nos[first], nonblank_line_nos[last] + 1)
                    )
                seen_line_runs.add(run)
        words = WORD_PATTERN.findall(text)
        word_positions = [
            (line_no, word.start())
            for line_no, line in enumerate(lines)
            for word in WORD_PATTERN.finditer(line)
        ]
        for length in (min_words, min_words + 1):
            for first in range(len(words) - length + 1):
                run = tuple(words[first : first + length])
                if run in seen_word_runs:
                    deleted_words.update(word_positions[first : first + length])
                    deleted_lines.update(
                        range(
                            word_positions[first][0] + 1,
                            word_positions[first + length - 1][0],
                        )
                    )
                seen_word_runs.add(run)
        for line_no in {line_no for line_no, _ in deleted_words}:
            line = lines[line_no]
            remaining_text = "".join(
                word[0]
                for word in WORD_PATTERN.finditer(line)
                if (line_no, word.start()) not in deleted_words
            )
            lines[line_no] = line.replace(line.strip(), remaining_text.strip())
            deleted_lines.update([] if remaining_text else [line_no])
        results.append(
            (
                doc_id,
                "\n".join(
                    line for n, line in enumerate(lines) if n not in deleted_lines
                ),
                sorted(deleted_lines),
            )
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (4, 6), (1, 50), (9, 1)])
def test_deduplication_matches_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c c", "d d d d", "e e e e e e", "", " ", "é"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(120)
    ]
    result_df = delete_repeated_runs(
        documents(spark, rows), min_lines=min_lines, min_words=min_words
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(
        rows, min_lines, min_words
    )


def test_removes_duplicate_passage_of_at_least_fifty_words_regardless_of_line_breaks(
    spark,
):
    head = generate_text("head", 6)
    line = generate_text("line", 41)
    tail = generate_text("tail", 3)
    rows = [
        (1, f"one {head}\n{line}\n{tail} two"),
        (2, f" three {head}\r\n{line}\n\n{tail} four"),
        (3, f"five {head} {line} {tail} six"),
        (4, f"seven {head}\n{line}\n{generate_text('tail', 2)} eight"),
    ]
    actual = collect_sorted_tuples(delete_repeated_runs(documents(spark, rows)))
    assert actual == [
        (*rows[0], []),
        (2, " three\r\nfour", [1, 2]),
        (3, "five six", []),
        (*rows[3], []),
    ]


@pytest.mark.parametrize(
    ("title", "rest"), [("{} Title", "{} Title"), ("Title {}", "{}")]
)
def test_keeps_only_first_occurrence_of_repeated_footer_and_long_paragraph(
    spark, title, rest
):
    """A word that follows the paragraph on every page counts as part of the duplicate passage."""
    footer = "About us\nContact\n\nAll rights reserved"
    paragraph = generate_text("shared", 51)
    rows = [
        (n, f"{paragraph}\n{title.format(n)}\nYes.\n{generate_text(n)}\n{footer}")
        for n in range(300)
    ]
    texts_by_id = dict(
        delete_repeated_runs(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts_by_id == {0: rows[0][1]} | {
        n: f"{rest.format(n)}\nYes.\n{generate_text(n)}" for n in range(1, 300)
    }


def test_removes_boilerplate_line_found_in_at_least_twenty_documents(spark):
    boilerplate_line = "All rights reserved."
    rare_line = "Thanks for reading this."
    bodies = [
        f"Very well.\n{rare_line if n else ''}\n{generate_text(n, 8)}\n{rare_line if n else ''}"
        for n in range(20)
    ]
    rows = [(n, f"{text}\n{boilerplate_line}") for n, text in enumerate(bodies)]
    expected = [(*rows[0], []), *((n, bodies[n], [4]) for n in range(1, 20))]
    assert collect_sorted_tuples(
        delete_repeated_runs(documents(spark, [*rows, rows[-1]]))
    ) == [*expected, expected[-1]]


def test_batch_winnowing_does_not_cross_document_boundaries():
    rules = [_SingleLineRule(False, 1, 3), _WindowRule(False, 3), _WindowRule(True, 50)]
    texts = [
        text.encode()
        for text in (
            generate_text(1, 49),
            "",
            generate_text(2, 50),
            "a\nb",
            "c\nd\n\ne",
            generate_text(3, 200),
            " ",
        )
    ]
    assert _fingerprint_segments(rules, texts).to_pylist() == [
        _fingerprint_segments(rules, [text])[0].as_py() for text in texts
    ]


def test_word_hashes_match_only_for_identical_bytes():
    words = [
        b"a" * n + differing_byte + b"a" * (size - n)
        for size in range(40)
        for n in range(size + 1)
        for differing_byte in (b"\0", b"b")
    ]
    hashes, offsets = _hash_words([b" ".join(words), b"", b"\t\r\n".join(words)])
    assert offsets.tolist() == [0, len(words), len(words), 2 * len(words)]
    assert hashes.tolist() == 2 * hashes[: len(words)].tolist() and len(
        set(hashes)
    ) == len(words)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, generate_text("twice"))]),
        "document",
        "lines",
        "deletion",
    )
    result_df = delete_repeated_runs(docs_df)
    expected_rows = [
        (6, "") if doc_id == 6 else (doc_id, text) for doc_id, text in EDGE_CASE_ROWS
    ] + [(None, "")]
    assert collect_sorted_tuples(
        result_df.select("doc_id", "text")
    ) == collect_sorted_tuples(documents(spark, expected_rows))
    assert_extra_columns_preserved(result_df, "document", "lines", "deletion")


def test_handles_empty_input(spark):
    assert delete_repeated_runs(documents(spark, [])).collect() == []
