"""Parse numbers from free-text listing fields. Unparseable input returns null and never raises."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from forecourt.functions.missing import as_column, null_if_empty

# Patterns for displacement and cylinder count in engine descriptions. Cylinder patterns are tried in order.
LITRES_PATTERN = r"(\d+\.?\d*)\s*L"
CYLINDER_PATTERNS = {
    "cyl": r"(\d+)\s*cyl",
    "v": r"V(\d+)",
    "inline": r"I-(\d+)",
    "cylinder": r"(\d+)\s*Cylinder",
}

# A plain number has no padding, plus sign, exponent or thousands separator.
_WHOLE_NUMBER = r"\A-?[0-9]+\z"
_DECIMAL_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_PATTERNS = {
    "int": _WHOLE_NUMBER,
    "bigint": _WHOLE_NUMBER,
    "double": _DECIMAL_NUMBER,
}


def parse_plain_number(text: Column | str, data_type: str) -> Column:
    """Parse a plain number as ``int``, ``bigint`` or ``double``. Returns null if malformed or out of range."""
    text = as_column(text)
    return when(text.rlike(_PLAIN_PATTERNS[data_type]), text.try_cast(data_type))


def _extract_digits(text: Column | str) -> Column:
    # A failed cast costs an exception per row, so prepend a zero to keep text without digits castable.
    return concat(lit("0"), regexp_replace(text, "[^0-9]+", ""))


def parse_odometer(text: Column | str) -> Column:
    """Parse the digits as an int: ``48,210 km`` is 48210. Zero becomes null, as sellers use it for "not given"."""
    return nullif(_extract_digits(text).try_cast("int"), lit(0))


def parse_consumption(text: Column | str) -> Column:
    """Litres per 100 km. A range such as ``9.0L - 9.5L/100km`` gives its first value."""
    first_value = substring_index(
        replace(as_column(text), lit("L/100km"), lit("")), " - ", 1
    )
    return null_if_empty(regexp_replace(first_value, "[^0-9.]+", "")).try_cast("double")


def parse_count(text: Column | str, default: float) -> Column:
    """Parse the digits as a double, or return ``default`` if there are none. Null and empty strings return null."""
    text = as_column(text)
    return when(text.rlike("[0-9]"), _extract_digits(text).try_cast("double")).when(
        text != "", float(default)
    )


def _extract_first_match(text: Column | str, pattern: str, ignore_case: bool) -> Column:
    # regexp_extract returns an empty string on no match, and converting that to null would evaluate the regex twice.
    return get(
        regexp_extract_all(text, lit(f"(?i){pattern}" if ignore_case else pattern), 1),
        0,
    )


def extract_displacement(engine: Column | str, ignore_case: bool = False) -> Column:
    """Extract the first displacement in litres from an engine description: ``3.5L V6`` is 3.5."""
    return _extract_first_match(engine, LITRES_PATTERN, ignore_case).try_cast("double")


def extract_cylinders(
    engine: Column | str,
    patterns: Mapping[str, str] = CYLINDER_PATTERNS,
    ignore_case: bool = False,
) -> Column:
    """Extract the cylinder count as an int using the first matching pattern: ``3.5L V6`` is 6."""
    return coalesce(
        *[
            _extract_first_match(engine, pattern, ignore_case)
            for pattern in patterns.values()
        ]
    ).try_cast("int")


def cylinder_rule(
    engine: Column | str,
    patterns: Mapping[str, str] = CYLINDER_PATTERNS,
    ignore_case: bool = False,
) -> Column:
    """Return the name of the pattern that `extract_cylinders` matches."""
    return coalesce(
        *[
            when(_extract_first_match(engine, pattern, ignore_case).isNotNull(), name)
            for name, pattern in patterns.items()
        ]
    )
