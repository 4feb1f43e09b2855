"""PII detection and redaction using gradient boosting over candidate spans, in DataFrame operations only.

Permissive regexes generate overlapping candidates, boosted trees score each on format and context, and a calibrated
threshold per kind filters them. Unambiguous formats are always detected. It all runs as one projection, with no shuffle.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    format_string,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from forecourt.llm.expressions import (
    let,
    prefix_scan,
    text_or_empty,
    unique_column_name,
)
from forecourt.llm.pii_candidates import candidates, certain_spans
from forecourt.llm.pii_model import Detector


def find_personal_data(
    docs: DataFrame, detector: Detector, text_column: str = "text"
) -> DataFrame:
    """Add ``spans``: an array of ``kind``, ``start``, ``end``, ``certain`` and ``probability``, ordered by start.

    Offsets are zero-based code points, with exclusive ends. Certain spans are always included, even if they overlap.
    A span accepted by the detector is included unless another span contains it; for identical offsets, the highest
    probability wins.

    Null or empty text yields no spans. Each row is scanned independently and in full, so duplicate rows get the same
    spans and empty input produces empty output.
    """
    text = text_or_empty(text_column)
    candidates_column = unique_column_name(docs, "candidates")

    def with_sort_key(span: Column, certain: bool) -> Column:
        probability = lit(1.0) if certain else span["probability"]
        span_fields = [span[field].alias(field) for field in ("kind", "start", "end")]
        result = struct(
            *span_fields,
            lit(certain).alias("certain"),
            probability.alias("probability"),
        )
        sort_key = array(
            span["start"], -span["end"], lit(int(not certain)), -probability
        )
        return struct(sort_key.alias("order"), result.alias("span"))

    def drop_nested_spans(spans: Column) -> Column:
        return _with_running_max_end(
            spans,
            lambda max_ends: F.filter(
                spans, lambda s, i: s["certain"] | (s["end"] > max_ends[i])
            ),
        )

    keyed_spans = concat(
        transform(certain_spans(text), lambda span: with_sort_key(span, True)),
        transform(
            detector.accepted(candidates_column),
            lambda span: with_sort_key(span, False),
        ),
    )
    candidates_df = docs.withColumn(candidates_column, candidates(text))
    return candidates_df.withColumn(
        "spans", let(sort_array(keyed_spans)["span"], drop_nested_spans)
    ).drop(candidates_column)


def redact(spans_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the ``spans`` from `find_personal_data` with placeholders such as ``<EMAIL>``.

    Overlapping spans merge into one placeholder, named after the first. Text without spans is unchanged, even if null.
    """
    text, spans = col(text_column), col("spans")

    # UTF-32 is fixed-width and can be sliced by offset; UTF-8 would need a scan from the start for every slice.
    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("<%s>", upper(span["kind"]))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, redact_segment),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: _with_running_max_end(
            spans, lambda max_ends: replace_spans(utf32_bytes, max_ends)
        ),
    )
    return spans_df.withColumn(
        text_column, when(size(spans) > 0, redacted).otherwise(text)
    )


def _with_running_max_end(spans: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body`` on an array whose element ``i`` is the maximum end offset of the first ``i`` spans."""
    return let(prefix_scan(array_prepend(spans["end"], 0), greatest), body)
