"""Predefined queries that apply each corpus operator to a full table in a data directory.

The directory holds ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    substring_index,
    transform,
    try_element_at,
)

from forecourt.llm.capture_index import build_capture_index
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.expressions import text_or_empty
from forecourt.llm.html_extraction import extract_main_text
from forecourt.llm.line_dedup import delete_repeated_runs
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.pii import find_personal_data
from forecourt.llm.pii_candidates import CERTAIN_GENERATORS, CONTEXT_KEYWORDS
from forecourt.llm.pii_examples import generate_synthetic_examples
from forecourt.llm.pii_model import fit_detector
from forecourt.llm.quality import RULES, evaluate_quality
from forecourt.llm.sharding import assign_shards, shuffle_key
from forecourt.llm.simhash import near_duplicate_groups
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.warc import read_archives, resolve_revisits, write_archives
from forecourt.sources.scratch import materialize, create_temp_dir
from forecourt.sources.tables import load_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
SHARDS = 8


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, matched items and passage offsets."""
    contamination_df = find_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("passages"), "start", "end").alias("passages"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's certain PII spans, plus all spans including the detector's."""
    spans_df = find_personal_data(
        _load_documents(spark, data_dir),
        fit_detector(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_by_kind(spans: Column) -> Column:
        return _format_spans(
            concat(*(filter_by_kind(spans, kind) for kind in CONTEXT_KEYWORDS)),
            "kind",
            "start",
            "end",
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(certain_spans, generator.kind))
            .cast("bigint")
            .alias(f"n_{generator.kind}")
            for generator in CERTAIN_GENERATORS
        ),
        sha2(format_by_kind(certain_spans), 256).alias("base_sha256"),
        format_by_kind(col("spans")).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to binary token files, read them back, and return each document's offset and checksum."""
    output_dir = create_temp_dir(spark, "token-files")
    tokenizer_path = _tokenizer_path(tokenizer_dir, WORD_TOKENIZER)
    write_token_files(
        _load_documents(spark, data_dir), output_dir, tokenizer_path, END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text, with its length in code points."""
    extracted_df = extract_main_text(load_table(spark, data_dir, "pages", spread=True))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each record with its rank in the merged capture index."""
    output_dir = create_temp_dir(spark, "archives")
    write_archives(load_table(spark, data_dir, "pages"), output_dir)
    index_df = build_capture_index(
        resolve_revisits(materialize(read_archives(spark, output_dir, payloads=False)))
    )
    digest = substring_index("digest", ":", -1).alias("payload_digest")
    return index_df.select(
        "page_id",
        "payload_bytes",
        digest,
        "record_type",
        "refers_to",
        "url_key",
        "rank",
        "capture_no",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    basic_rules = RULES["too_short"], RULES["repeated_phrases"]
    is_short, is_repetitive = (
        rule.apply(*map(col, rule.inputs)) for rule in basic_rules
    )
    quality_df = evaluate_quality(_load_documents(spark, data_dir), report=measures)
    return quality_df.select(
        "doc_id", *measures, (is_short | is_repetitive).alias("base_failed"), "kept"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shuffled shards of near-equal byte size, counting one separator byte per text."""
    text_bytes = text_or_empty("text").cast("binary")
    size = octet_length(text_bytes).cast("bigint") + 1
    sharded_df = assign_shards(
        _load_documents(spark, data_dir),
        SHARDS,
        shuffle_key(),
        size,
        tie_break=("doc_id", "text"),
    )
    # Byte-balanced sharding does not guarantee where a row goes when a shard is added, so grown_shard is null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    checksum = crc32(text_bytes).alias("text_crc32")
    return sharded_df.select(
        "doc_id", size.alias("size"), checksum, strategy, "shard", "slot", grown_shard
    )


def texts_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later duplicates of three-line runs, fifty-word runs and boilerplate lines, and list the removed lines."""
    deduplicated_df = delete_repeated_runs(_load_documents(spark, data_dir))
    return deduplicated_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("bigint")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its connected component (Hamming distance <= 3)."""
    groups_df = near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document into subword pieces, decode it, and return digests of both and the bytes spanned."""
    encoded_df = encode_and_decode(_load_documents(spark, data_dir), tokenizer_dir)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spanned_bytes"
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add each document's subword pieces and decoded text, with counts and digests for comparing runs."""
    model_path = _tokenizer_path(tokenizer_dir, PIECE_MODEL)
    spanned_bytes = try_element_at("ends", lit(-1)) - get("starts", 0)
    return encode_pieces(docs, model_path, decode=True).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
            "decoded_sha256": sha2("decoded", 256),
            "spanned_bytes": coalesce(spanned_bytes, lit(0)).cast("bigint"),
        }
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Serialize spans to a string, with fields separated by colons and spans by commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
