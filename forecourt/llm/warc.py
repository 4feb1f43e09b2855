"""Read and write web archives in the WARC 1.1 format (ISO 28500), with one gzip member per record.

Each task streams its own archive. A duplicate payload is stored once, and its other captures become revisit records.
Duplicates are detected from digests alone, and payloads are shuffled only if the set of duplicated digests is too
large to broadcast.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    replace,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
    when,
)

from forecourt.llm.binary_files import (
    create_output_folder,
    list_files,
    open_file,
    write_file,
)
from forecourt.llm.tasks import map_partitions, configure_for_text
from forecourt.sources.scratch import materialize

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, digest string, "
    "refers_to_record string, payload_bytes bigint, file string, offset bigint, length bigint, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 100,
) -> dict:
    """Write one record per page to an empty ``folder``, and return the number of files and bytes written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes the
    response record and the others become revisit records. The id is stored in the extension field ``WARC-Page-ID``.

    Null HTML is written as an empty payload, a null or missing timestamp defaults to the Unix epoch, and a null id or
    URL omits its header. Spaces and control characters in a URL are percent-encoded. Null ids sort last, and ties are
    broken by URL and timestamp. Duplicate rows produce duplicate records, and empty input produces an empty folder.
    """
    folder = create_output_folder(configure_for_text(pages.sparkSession), folder)
    page_id = col(id_column).cast("bigint")
    payload = coalesce(col(html_column).cast("binary"), lit(b""))
    epoch_seconds = (
        lit(0) if captured_at is None else coalesce(unix_seconds(captured_at), lit(0))
    )
    date = timestamp_add(
        "second", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    capture = struct(
        page_id.isNull().alias("unnamed"),
        page_id.alias("id"),
        col(url_column).alias("url"),
        concat(replace(date.cast("string"), lit(" "), lit("T")), lit("Z")).alias(
            "date"
        ),
    )
    captures = pages.select(
        sha2(payload, 256).alias("digest"),
        capture.alias("capture"),
        payload.alias("payload"),
    )

    by_digest = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = by_digest.agg(
        F.min("capture").alias("original"), count("*").alias("count")
    ).filter("count > 1")
    records = captures.join(materialize(duplicates_df.drop("count")), "digest", "left")
    file_sizes_df = map_partitions(
        records, partial(_write_archive, folder), "bytes bigint"
    )
    n_files, n_bytes = file_sizes_df.agg(count("*"), F.sum("bytes")).first()
    return {"files": n_files, "bytes": n_bytes or 0}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records in a folder's ``*.warc.gz`` files, with their file offsets and lengths.

    ``payload`` is the HTTP body as stored. Both it and ``payload_bytes`` are null for a revisit record. If ``payloads``
    is false, ``payload`` is omitted. A hexadecimal SHA-256 digest mismatch or a truncated file raises an error.
    """

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            for *fields, payload in _read_archive(path):
                yield *fields, payload if payloads else None

    records = map_partitions(
        list_files(configure_for_text(spark), folder, "*.warc.gz"),
        read_partition,
        _RECORDS_SCHEMA,
    )
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Set each revisit's ``payload_bytes`` and ``refers_to`` (page id) from its original response, if present."""
    referenced_ids = materialize(
        records.select(col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = records.filter("record_type = 'response'").join(
        referenced_ids, "record_id", "left_semi"
    )
    originals = responses.groupBy(col("record_id").alias("original")).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("original_bytes"),
    )
    # Responses join on their own id to avoid skew, because a null join key would send them all to one task.
    join_key = coalesce("refers_to_record", "record_id")
    joined_df = records.join(
        materialize(originals), join_key == col("original"), "left"
    )
    resolved_columns = {
        "payload_bytes": coalesce("payload_bytes", "original_bytes"),
        "refers_to": when(col("record_type") == "revisit", col("refers_to")),
    }
    return joined_df.withColumns(resolved_columns).drop("original", "original_bytes")


def _write_archive(folder: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    if first := next(rows, None):
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(folder, name),
            "WARC-Date": first[1]["date"],
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = _build_gzip_member(
            headers, b"software: forecourt\r\nformat: WARC File Format 1.1\r\n"
        )
        yield (
            write_file(
                folder,
                name,
                chain(
                    [warcinfo],
                    (_build_capture_member(*row) for row in chain([first], rows)),
                ),
            ),
        )


def _build_capture_member(
    digest: str, capture: dict, payload: bytes, original: dict | None
) -> bytes:
    is_revisit = original not in (None, capture)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(digest, *capture.values()),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_header_url(capture["url"]),
        "WARC-Page-ID": capture["id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, *original.values()),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return _build_gzip_member(
        headers, http_header if is_revisit else http_header + payload
    )


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = b"".join([raw_header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def _read_archive(path: str) -> Iterator[tuple]:
    for offset, length, record in _iter_gzip_members(path):
        raw_header, _, body = record.partition(_BLANK_LINE)
        version, *lines = raw_header.decode(errors="replace").split("\r\n")
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or body[int(headers["content-length"]) :] != _BLANK_LINE
        ):
            raise ValueError(
                f"{path} does not hold exactly one record at byte {offset}"
            )
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        payload = (
            body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
            if headers["warc-type"] == "response"
            else None
        )
        digest = headers.get("warc-payload-digest")
        page_id = headers.get("warc-page-id")
        digest_match = re.fullmatch("sha256:([0-9a-f]{64})", digest or "")
        if (
            digest_match
            and payload is not None
            and digest_match[1] != sha256(payload).hexdigest()
        ):
            raise ValueError(
                f"The payload at byte {offset} of {path} does not match its digest"
            )
        yield (
            headers["warc-record-id"],
            headers["warc-type"],
            int(page_id) if page_id else None,
            headers.get("warc-target-uri"),
            headers["warc-date"],
            digest,
            headers.get("warc-refers-to"),
            None if payload is None else len(payload),
            path.rpartition("/")[2],
            offset,
            length,
            payload,
        )


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    with open_file(path) as stream:
        offset, pending = 0, b""
        while pending := pending or stream.read(_READ_BYTES):
            decompressor, parts, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (pending := pending or stream.read(_READ_BYTES)):
                    raise ValueError(
                        f"{path} is cut short in the record at byte {offset}"
                    )
                parts.append(decompressor.decompress(pending))
                length += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
            yield offset, length, b"".join(parts)
            offset += length
