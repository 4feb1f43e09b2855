"""Column expressions that extract certain and candidate PII spans, and the features used to score the candidates.

Offsets are zero-based code points, with exclusive ends. The patterns are possessive or bounded and start only at
token boundaries, so very long tokens match in linear time without overflowing the stack.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from forecourt.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class CandidateGenerator:
    """Finds the leftmost matches of ``pattern`` that pass ``valid``. The cheaper ``clue`` regex prefilters texts."""

    kind: str
    pattern: str
    clue: str = "[0-9]"
    valid: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return an array of ``kind``, ``start``, ``end``, ``value``, and the context ``before`` and ``after``."""

        # Matches and the gaps between them cover the whole text, so their cumulative lengths give the offsets.
        def build_spans(matches: Column, gaps: Column) -> Column:
            def build_span(end: Column, i: Column) -> Column:
                return struct(
                    lit(self.kind).alias("kind"),
                    (end - length(matches[i])).alias("start"),
                    end.alias("end"),
                    matches[i].alias("value"),
                    right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                )

            segment_lengths = transform(
                matches, lambda value, i: length(gaps[i]) + length(value)
            )
            return transform(prefix_scan(segment_lengths, operator.add), build_span)

        def locate_matches(matches: Column) -> Column:
            return when(
                size(matches) > 0,
                let(split(text, self.pattern), lambda gaps: build_spans(matches, gaps)),
            )

        matched_spans = when(
            text.rlike(self.clue),
            let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches),
        )
        return coalesce(
            (
                F.filter(matched_spans, lambda span: self.valid(span["value"]))
                if self.valid
                else matched_spans
            ),
            array(),
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return when(product > 9, product - 9).otherwise(product)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        operator.add,
    )
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


# Formats treated as PII regardless of context. These bypass the model.
CERTAIN_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _has_valid_octets
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", valid=_is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)

# Permissive patterns that overlap each other and produce many false positives.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: at | ?[\[(]at[\])] ?| @ )"
        r"[a-z0-9-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
        r"\.[A-Za-z]|dot|DOT",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", ":"
    ),
    CandidateGenerator("ip", r"(?<!\d)\d{1,3}(?:\[\.\]\d{1,3}){3}(?!\d)", r"\[\."),
    CandidateGenerator("card", r"(?<!\d)\d(?:[ .-]?\d){11,18}(?!\d)"),
    CandidateGenerator("phone", r"(?<![\w+])\+?\(?\d[\d ().-]{5,18}\d(?!\w)"),
    CandidateGenerator(
        "national_id", r"(?<![\w.-])\d{3}[ -]?\d{2,3}[ -]?\d{3,4}(?![\w-])"
    ),
    CandidateGenerator(
        "bank_account", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"
    ),
    CandidateGenerator(
        "birth_date", r"(?<![\w.])\d{1,4}[./-]\d{1,2}[./-]\d{2,4}(?!\w)"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+-])(?=[\w+-]{8})(?=[\w+-]*\d)(?=[\w+-]*[A-Za-z])[\w+-]++"
    ),
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers or codes.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": ("phone", "telephone", "tel", "call", "mobile", "cell", "fax", "telefon"),
    "national_id": ("ssn", "social security", "social insurance", "passport", "tax id"),
    "bank_account": ("iban", "account", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "dob",
        "birth",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "key",
        "apikey",
        "bearer",
        "passwort",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "part",
    "sku",
    "serial",
    "tracking",
    "version",
    "build",
    "commit",
    "checksum",
)


def certain_spans(text: Column) -> Column:
    """Return the spans matched by `CERTAIN_GENERATORS`, ordered by generator and then by start."""
    return concat(*(generator.spans(text) for generator in CERTAIN_GENERATORS))


def candidates(text: Column) -> Column:
    """Return `AMBIGUOUS_GENERATORS` matches as ``kind``, ``start``, ``end`` and an array of integer ``features``."""
    candidate_spans = concat(
        *(generator.spans(text) for generator in AMBIGUOUS_GENERATORS)
    )
    return transform(
        candidate_spans,
        lambda span: span.withField("features", _features(span)).dropFields(
            "value", "before", "after"
        ),
    )


def _features(span: Column) -> Column:
    kind = span["kind"]
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def is_preceded_by(keywords: Sequence[str]) -> Column:
        return before.rlike(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})[^\n]{{0,14}}\z"
        )

    count_patterns = (
        "[0-9]",
        "[a-z]",
        "[A-Z]",
        " ",
        "-",
        r"\.",
        ":",
        r"[\[(]",
        "[0-9]+",
    )
    shape_patterns = (
        r"^\+",
        r"^\p{XDigit}+$",
        "::",
        r"(?i)\b(?:com|org|net|edu|gov|de|fr|es|uk)$",
        "^(?:AKIA|ghp_|sk[-_]|xox)",
    )
    format_features = [
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(value.rlike(pattern) for pattern in shape_patterns),
        *(
            length(regexp_extract(variant, "[0-9]+", 0))
            for variant in (value, reverse(value))
        ),
        _is_card_number(value),
    ]
    context_features = [
        coalesce(
            *(
                when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[/$€£]\z"),
        after.rlike(r"^[/.,-]?\w"),
    ]
    return array(
        *(
            feature.cast("int")
            for feature in [
                *(kind == name for name in CONTEXT_KEYWORDS),
                *format_features,
                *context_features,
            ]
        )
    )
