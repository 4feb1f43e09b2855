"""Labelled sentences with synthetic PII, for training a detector when no annotated text is available.

All values are random. Hard negatives such as order numbers and versions are mixed in without a label, so the detector
has to learn from both a value's format and its preceding context.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from forecourt.functions.constants import constant
from forecourt.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

# The character set that each placeholder in a format is sampled from.
_PLACEHOLDERS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

_NUMBER_ROWS = ["# ## # ## #", "# " * 30 + "#", "## " * 14 + "##", "#.# " * 9 + "#.#"]

# Formats by kind, in four grades: never PII, PII only after a context keyword, PII unless after a non-PII keyword,
# and always PII.
_FORMATS = {
    "email": (
        ["~~~~~ at ~~~~.~~~~~~", "~~~~ at ##.##~", "~~~~~~~ at ~~~~~.^~~"],
        ["~~~~~ at ~~~~~~.com", "~~~~~~~~~ at ~~~~.org"],
        ["~~~~~~ at ~~~~~ dot com", "~~~ at ~~~~~~~ dot org", "~~~~.~~~~~ @ ~~~~~.de"],
        [
            "~~~~~ [at] ~~~~~ [dot] com",
            "~~~~##(at)~~~~~~.net",
            "~~~.~~~~~[at]~~~~[dot]~~",
        ],
    ),
    "ip": (
        ["##:##:##", "#:##:##", "##:##:##:###"],
        [],
        ["%%:%%:%%:%%:%%:%%"],
        [
            "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
            "2a0#:%%%%::%%%%:%%",
            "fe80::%%%%:%%%%",
            "1##[.]##[.]#[.]##",
        ],
    ),
    "card": (
        ["#.###.###.###.###", "0.##############", "978-#-###-#####-#", *_NUMBER_ROWS],
        ["################", "###############", "#############"],
        [
            "#### #### #### ####",
            "####-####-####-####",
            "####.####.####.####",
            "#### ###### #####",
        ],
        [],
    ),
    "phone": (
        [
            "19##-20##",
            "#.###.###",
            "##.######",
            "1##.##.#.1##",
            "##.1##.##.##",
            "1##.1##.1##.1##",
            *_NUMBER_ROWS,
        ],
        ["##########", "###-####", "### ####", "0##########"],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
            "1-###-###-####",
        ],
        ["+# (###) ###-####", "+## ### ### ###", "+## ## ####", "+###########"],
    ),
    "national_id": (
        [],
        ["#########", "### ### ###", "### ## ####"],
        ["###-##-####"],
        [],
    ),
    "bank_account": (
        [],
        ["^^##&&&&&&&&"],
        ["^^####################", "^^##^^^^##############"],
        [
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
            "^^## #### #### #### #### ####",
        ],
    ),
    "birth_date": (
        ["#.#.##", "#.##.###"],
        ["19##-0#-2#", "1#/0#/19##", "2#.0#.19##", "#/1#/19##"],
        [],
        [],
    ),
    "secret": (
        [],
        [
            "%" * 18,
            "%" * 32,
            "%" * 40,
            "*" * 11 + "#",
            "*" * 24,
            "&" * 40,
            "~~~~~~##",
            "^~~~~~~~####",
            "^^-####-^^",
        ],
        [],
        [
            "AKIA" + "&" * 16,
            "ghp_" + "*" * 36,
            "sk_live_" + "*" * 24,
            "xoxb-" + "*" * 28,
        ],
    ),
}
_FILLER_WORDS = (
    "see",
    "it was",
    "and then",
    "about",
    "value",
    "total",
    "note",
    "the result",
    "siehe",
    "voir",
    "",
)
_CONNECTORS = (" ", " ", " ", ": ", " is ", " no. ", " number ", "=", ' = "', " me on ")
_ENDINGS = (" and so on", ".", ". Next", ", thanks", '"', "\n", "")


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate sentences as ``text``, labelled with their PII ``spans`` (kind, start, end)."""

    def sample_element(choices: Column, *salt: Column) -> Column:
        return choices[pmod(xxhash64(lit(seed), "id", *salt), size(choices))]

    def sample_string(choices: tuple[str, ...], salt: str) -> Column:
        return sample_element(constant(choices, "array<string>"), lit(salt))

    formats = [
        {
            "kind": kind,
            "grade": grade,
            "format": list(pattern),
            "leads": [NON_PII_KEYWORDS, _FILLER_WORDS, CONTEXT_KEYWORDS[kind]],
        }
        for kind, grades in _FORMATS.items()
        for grade, patterns in enumerate(grades)
        for pattern in patterns
    ]
    template_schema = "struct<kind string, grade int, format array<string>, leads array<array<string>>>"
    templates = constant(formats, f"array<{template_schema}>")
    alphabets = constant(
        {placeholder: list(chars) for placeholder, chars in _PLACEHOLDERS.items()},
        "map<string, array<string>>",
    )
    templates_df = spark.range(rows).select(
        "id", (col("id") % 3).alias("support"), inline(array(sample_element(templates)))
    )

    value_chars = transform(
        "format",
        lambda char, i: coalesce(
            sample_element(try_element_at(alphabets, char), i), char
        ),
    )
    prefix = concat(
        sample_element(col("leads")[col("support")], lit("lead")),
        sample_string(_CONNECTORS, "connector"),
    )
    span = struct(
        "kind",
        length(prefix).alias("start"),
        (length(prefix) + size("format")).alias("end"),
    )
    return templates_df.select(
        concat(
            prefix, array_join(value_chars, ""), sample_string(_ENDINGS, "ending")
        ).alias("text"),
        when(col("grade") + col("support") >= 3, array(span))
        .otherwise(array())
        .alias("spans"),
    )
