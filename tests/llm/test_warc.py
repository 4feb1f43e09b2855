import gzip
import random
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from forecourt.llm.capture_index import build_capture_index, merge_runs, url_key
from forecourt.llm.warc import read_archives, resolve_revisits, write_archives
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    with_extra_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


@given(st.lists(st.lists(st.text("abé", max_size=3)).map(sorted), max_size=20))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(line for run in runs for line in run)


def test_edge_case_pages_round_trip_and_revisits_refer_to_lowest_id(spark, tmp_path):
    # The last payload looks like a WARC record, and one URL attempts header injection.
    large_html = "é" * 50
    small_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        (7, "http://a.test/", large_html, "revisit", 3),
        (7, "http://a.test/", large_html, "revisit", 3),
        (3, None, large_html, "response", None),
        (None, "", large_html, "revisit", 3),
        (4, "http://a.test/\r\nWARC-Type: revisit", small_html, "response", None),
        (5, "http://a.test/é", small_html, "response", None),
        (0, "http://b.test/", None, "response", None),
        (8, "http://b.test/", generate_text(8, 200_000), "response", None),
        (9, "http://b.test/", warc_like_html, "response", None),
    ]
    pages = with_extra_columns(
        make_df(spark, PAGE_SCHEMA, [case[:3] for case in cases]),
        "digest",
        "payload",
        "original",
    )
    captured_at = lit(datetime(2025, 3, 9, 2, 30, tzinfo=UTC))
    assert write_archives(pages.repartition(3), str(tmp_path), captured_at)["files"] > 1
    records = resolve_revisits(read_archives(spark, str(tmp_path))).collect()

    def build_expected_record(page_id, _, html, record_type, refers_to):
        payload = (html or "").encode()
        stored_payload = None if refers_to else payload
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            f"sha256:{sha256(payload).hexdigest()}",
            stored_payload,
        )

    actual = [
        (r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.digest, r.payload)
        for r in records
    ]
    assert Counter(actual) == Counter(build_expected_record(*case) for case in cases)
    assert {r.url for r in records} >= {
        None,
        "http://a.test/é",
        "http://a.test/%0D%0AWARC-Type:%20revisit",
    }
    for record in records:
        member = gzip.decompress(
            (tmp_path / record.file).read_bytes()[record.offset :][: record.length]
        )
        assert member.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )
        assert (
            f"{record.record_id}\r\nWARC-Date: 2025-03-09T02:30:00Z\r\n".encode()
            in member
        )


@pytest.mark.parametrize(
    ("cut", "message"), [(None, "does not match its digest"), (-9, "cut short")]
)
def test_corrupt_or_truncated_archive_raises(spark, tmp_path, cut, message):
    # This record is deliberately corrupted for the test.
    header = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:{'0' * 64}\r\nContent-Length: 6\r\n\r\n"
    (tmp_path / "bad.warc.gz").write_bytes(
        gzip.compress(f"{header}H\r\n\r\nx\r\n\r\n".encode())[:cut]
    )
    with pytest.raises(Exception, match=message):
        read_archives(spark, str(tmp_path)).collect()


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://user@www.Example.com:80/A?z=1&b=2#top": "com,example)/a?b=2&z=1",
        "https://example.com": "com,example)/",
        "https://m.example.com:8080/a b": "com,example,m:8080)/a%20b",
        "mailto:someone": "mailto:someone",
        "": "-",
        None: "-",
    }
    urls = make_df(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


def test_capture_index_matches_global_sort_when_hot_url_spans_ranges(spark):
    rng = random.Random(6)
    dates = [None, *(f"2024-0{month}-01T00:00:00Z" for month in range(1, 10))]
    paths = ["hot"] * 30 + [f"p{n}" for n in range(50)] + ["p", "é", "😀"]
    rows = [
        (f"{n:04d}", f"http://a.test/{rng.choice(paths)}", rng.choice(dates))
        for n in range(1500)
    ]
    rows += rows[:2]
    records = with_extra_columns(
        make_df(spark, "record_id string, url string, date string", rows),
        "line",
        "rank",
        "first",
    )
    index = build_capture_index(records.repartition(4), range_rows=100, run_bytes=9000)
    actual = sorted(index.collect(), key=lambda row: row.rank)
    assert [row[:3] for row in actual] == sorted(
        rows, key=lambda row: (row[1], row[2] or "", row[0])
    )
    capture_counts = Counter()
    for rank, row in enumerate(actual):
        assert (row.rank, row.capture_no) == (rank, capture_counts[row.url_key])
        capture_counts[row.url_key] += 1
    assert_extra_columns_preserved(index, "line", "first")


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path)) == {
        "files": 0,
        "bytes": 0,
    }
    assert (
        collect_sorted_tuples(
            build_capture_index(
                resolve_revisits(read_archives(spark, str(tmp_path), payloads=False))
            )
        )
        == []
    )
