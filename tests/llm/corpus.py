"""Synthetic documents for testing the corpus operators."""

import random

from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def generate_text(seed, num_words=60):
    """Generate deterministic text of random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnprst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


# Nulls in both columns, empty and very long texts, ties, duplicate rows, and special Unicode and control characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (None, generate_text("nameless")),
    (None, None),
    (4, generate_text("twice")),
    (4, generate_text("twice")),
    (5, generate_text("tie")),
    (5, generate_text("other tie")),
    (6, generate_text("tie")),
    (
        -7,
        "ÉCOLE Straße İstanbul ΣΟΦΟΣ e\u0301 😀 漢字 \u00a0\u2028\x1c\x85 \ufeff a\x00b ▁ <|endoftext|> <s> It's",
    ),
    (2**63 - 1, "one"),
    (8, "\n".join(generate_text(f"long {line}", 40) for line in range(1500))),
    (9, "x" * 30_000),
]


def documents(spark, rows, partitions=3):
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def with_extra_columns(df, *column_names):
    """Add literal columns whose value is their own name, plus one whose name needs quoting."""
    return df.withColumns({name: lit(name) for name in (*column_names, "odd.name")})


def assert_extra_columns_preserved(df, *column_names):
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in (*column_names, "odd.name")
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
