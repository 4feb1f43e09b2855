"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.expressions import unique_column_name
from forecourt.llm.line_dedup import delete_repeated_runs
from forecourt.llm.quality import drop_low_quality
from forecourt.llm.queries import encode_and_decode
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import load_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows pass or fail together."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated runs of lines and repeated boilerplate lines, and drop documents that this leaves blank.

    If an ``n_chars`` column exists, it is recomputed for modified documents. Null and empty texts pass through
    unchanged. Duplicate rows are treated as one document, so all of them are kept.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    size_col = unique_column_name(docs, "size")
    is_unchanged = octet_length("text").eqNullSafe(col(size_col))
    deduped_df = delete_repeated_runs(
        docs.withColumn(size_col, octet_length("text")), removed_column=removed_col
    )
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        filtered_df = filtered_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return filtered_df.drop(removed_col, size_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster.

    Duplicate rows are reduced to one row, as are all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null texts, empty texts and duplicate rows are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and hash its token ids and decoded text. Null and empty texts produce no tokens."""
    return encode_and_decode(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = load_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
