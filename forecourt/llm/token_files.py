"""Read and write token ids as compact binary files, sorted by document id.

Token ids are replaced by their frequency rank in the corpus, most frequent first, and the ranks are encoded with Stream
VByte. Most tokens then take one byte and two bits. All numbers are little-endian. An output folder contains:

``vocabulary.json``
    The rank-to-token-id mapping and the folder's totals. It is written last and serves as the completion marker.
``tokens-000000.svb``, ...
    The 8 magic bytes ``FCTOKEN1`` and the number of tokens in all earlier files (uint64), then one record per document:
    id (int64), id-present flag (1 byte), token count and encoded length (uint32 each), and the encoded bytes.
"""

from __future__ import annotations

import math
import os
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from tokenizers import Tokenizer

from forecourt.llm import stream_vbyte
from forecourt.llm.binary_files import (
    create_output_folder,
    list_files,
    open_file,
    write_file,
)
from forecourt.llm.expressions import text_or_empty
from forecourt.llm.sharding import MIN_KEY, compute_key_ranges, summarize_keys
from forecourt.llm.tasks import (
    map_partitions,
    make_row_udf,
    read_model,
    shuffle_partitions,
    configure_for_text,
)
from forecourt.llm.word_encoder import WordEncoder
from forecourt.sources.files import read_json, write_json
from forecourt.sources.scratch import create_temp_dir

_MAGIC = b"FCTOKEN1"
_FILE_HEADER = "<8sQ"
_RECORD_HEADER = "<q?II"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_tokens: int = 2**28,
) -> dict:
    """Tokenise each text in full, append ``end_id``, and write the ids to an empty ``folder``. Return its totals.

    ``tokenizer_path`` is a JSON file for the tokenizers library. No special tokens are added. Files are of near-equal
    size, with at most about ``file_tokens`` tokens each. Writes are idempotent: a retried task writes the same bytes.

    A null or empty text produces only the end id. Null ids sort first, documents with the same id are ordered by their
    bytes, and duplicate rows are preserved. Empty input produces a complete folder with no token files.
    """
    spark = configure_for_text(docs.sparkSession)
    folder = create_output_folder(spark, folder)
    definition = read_model(tokenizer_path)
    id_count = max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values()) + 1
    id_type = np.min_scalar_type(id_count - 1).newbyteorder("<")

    # Ranks are known only after every text is tokenised, so stage the raw token ids in shared storage.
    texts_df = docs.select(col(id_column).cast("bigint"), text_or_empty(text_column))
    staging_path = f"{create_temp_dir(spark, 'tokens')}/rows"
    # Each worker keeps its own copy of a broadcast value across tasks, so this dict acts as a per-worker word cache.
    word_cache = spark.sparkContext.broadcast({})
    tokenise = partial(_tokenise, definition, id_type, end_id, word_cache)
    tokenised_df = texts_df.mapInArrow(
        tokenise, "doc_id bigint, size bigint, ids binary"
    )
    tokenised_df.write.option("parquet.block.size", 2**25).parquet(
        staging_path, compression="zstd"
    )
    word_cache.unpersist()
    staged_df = spark.read.parquet(staging_path).withColumn(
        "key", coalesce("doc_id", lit(MIN_KEY))
    )

    by_frequency = _ids_by_frequency(staged_df, id_count, id_type)
    summary = summarize_keys(staged_df)
    ranges = compute_key_ranges(
        staged_df,
        summary,
        max(shuffle_partitions(spark), math.ceil(summary.size / file_tokens)),
        slack=0.05,
    )
    encoded = make_row_udf(
        partial(_make_rank_encoder, by_frequency, id_count, id_type),
        "binary",
        col("ids"),
    )
    records_df = staged_df.select(
        ranges.number(col("key")).alias("file"),
        "doc_id",
        "size",
        encoded.alias("coded"),
    )
    sorted_df = records_df.repartitionById(
        len(ranges), col("file")
    ).sortWithinPartitions("doc_id", "size", "coded")
    file_sizes_df = map_partitions(
        sorted_df, partial(_write_records, folder, ranges.size_before), "bytes bigint"
    )
    n_files, n_bytes = file_sizes_df.agg(count("*"), F.sum("bytes")).first()

    totals = {
        "documents": summary.rows,
        "tokens": summary.size,
        "files": n_files,
        "bytes": n_bytes or 0,
    }
    write_json(
        spark,
        f"{folder}/vocabulary.json",
        {**totals, "end_id": end_id, "ids_by_rank": by_frequency},
    )
    return totals


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 binary if ``packed`` is set. Files are streamed one record at a time.
    An incomplete folder, a file in another format or a truncated record raises an error.
    """
    ids_by_rank = np.array(
        read_json(configure_for_text(spark), f"{folder}/vocabulary.json")[
            "ids_by_rank"
        ],
        "<i4",
    )

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            for doc_id, start, ranks in _read_records(path):
                ids = ids_by_rank.take(ranks)
                yield doc_id, start, len(ids), ids.tobytes() if packed else ids

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_partitions(
        list_files(spark, folder, "tokens-*.svb"), read_partition, schema
    )


def _tokenise(
    definition: bytes,
    id_type: np.dtype,
    end_id: int,
    known: Broadcast,
    batches: Iterator,
) -> Iterator:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder, end_bytes = None, np.array([end_id], id_type).tobytes()
    for batch in batches:
        encoder = encoder or WordEncoder(definition, id_type, known.value)
        ids = [encoded + end_bytes for encoded in encoder(batch.column(1))]
        sizes = pa.array(
            [len(encoded) // len(end_bytes) for encoded in ids], pa.int64()
        )
        yield pa.record_batch(
            [batch.column(0), sizes, pa.array(ids, pa.binary())],
            names=["doc_id", "size", "ids"],
        )


def _ids_by_frequency(df: DataFrame, id_count: int, id_type: np.dtype) -> list[int]:
    """Return observed token ids by descending frequency, then ascending id. Collects at most one row per id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_count, np.int64)
        for batch in batches:
            counts += np.bincount(
                np.frombuffer(b"".join(batch.column(0).to_pylist()), id_type),
                minlength=id_count,
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], names=["id", "n"]
        )

    counts_df = (
        df.select("ids")
        .mapInArrow(count_ids, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return [
        row.id for row in sorted(counts_df.collect(), key=lambda row: (-row.n, row.id))
    ]


def _make_rank_encoder(by_frequency: list[int], id_count: int, id_type: np.dtype):
    ranks = np.zeros(id_count, np.uint32)
    ranks[by_frequency] = np.arange(len(by_frequency))
    return lambda ids: stream_vbyte.encode(ranks.take(np.frombuffer(ids, id_type)))


def _write_records(
    folder: str, starts: list[int], rows: Iterator[tuple]
) -> Iterator[tuple]:
    for file_index, documents in groupby(rows, itemgetter(0)):
        header = struct.pack(_FILE_HEADER, _MAGIC, starts[file_index])
        records = (
            struct.pack(
                _RECORD_HEADER, doc_id or 0, doc_id is not None, n_tokens, len(encoded)
            )
            + encoded
            for _, doc_id, n_tokens, encoded in documents
        )
        yield (
            write_file(
                folder, f"tokens-{file_index:06d}.svb", chain([header], records)
            ),
        )


def _read_records(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    with open_file(path) as stream:
        magic, start = struct.unpack(
            _FILE_HEADER, stream.read(struct.calcsize(_FILE_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        while header := stream.read(struct.calcsize(_RECORD_HEADER)):
            doc_id, has_id, n_tokens, n_bytes = struct.unpack(_RECORD_HEADER, header)
            yield doc_id if has_id else None, start, stream_vbyte.decode(
                stream.read(n_bytes), n_tokens
            )
            start += n_tokens
