import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boardpulse.llm import capture_index, loser_tree, queries, warc, warc_format
from boardpulse.llm.corpus import read
from tests.llm.corpora import create_partitioned_df, generate_text, to_multiset


def create_pages_df(spark, rows):
    columns = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return create_partitioned_df(spark, rows, **columns, captured_at=pa.timestamp("us"))


def expected_records(pages):
    payloads = [(page[0], (page[2] or "").encode()) for page in pages]
    for page_id, payload in payloads:
        canonical_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id != canonical_id
        type_fields = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_fields


def described(captures_df):
    return captures_df[
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ]


@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted), max_size=20))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree.merge(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://ada@WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert capture_index.url_key(url) == key


@pytest.mark.parametrize("broadcast_limit", [10 << 20, -1])
def test_edge_case_pages_round_trip(spark, configure, tmp_path, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # The URL and page body that mimic WARC headers are synthetic adversarial parser inputs.
    pages = [
        (7, "http://example.org/a", "é" * 50),
        (3, "http://example.org/b\r\nWARC-Type: revisit", "é" * 50),
        (3, "http://example.org/b\r\nWARC-Type: revisit", "é" * 50),
        (None, None, "é" * 50),
        (4, "", "x" * 99),
        (5, "not a url ü", "x" * 99),
        (6, "http://example.org/c", None),
        (8, "http://example.org/d", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
        (9, "http://example.org/e", generate_text(1, 90_000)),
    ]
    warc.write_archives(create_pages_df(spark, pages), str(tmp_path))
    captures_df = warc.read_captures(spark, str(tmp_path))
    assert to_multiset(described(captures_df)) == to_multiset(expected_records(pages))
    for row in captures_df.collect():
        gzip_member = (tmp_path / row.filename).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header_prefix = f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\nWARC-Record-ID: {row.record_id}"
        assert gzip.decompress(gzip_member).startswith(header_prefix.encode())


def test_histories_are_sorted_across_part_files_and_merge_passes(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2026, 3, 1)
    sites = ["busy"] * 20 + [f"site{i}" for i in range(20)]
    pages = [
        (
            page_id,
            f"http://{rng.choice(sites)}.example/",
            "",
            start + timedelta(rng.randrange(90)),
        )
        for page_id in range(300)
    ]
    warc.write_archives(
        create_pages_df(spark, pages), str(tmp_path), archive_bytes=8_000, fan_in=3
    )
    runs = [path.read_text().splitlines() for path in tmp_path.glob("*.cdxj")]
    parts = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("index/*.cdxj"))
    ]
    assert len(runs) > 9 and sum(parts, []) == sorted(sum(runs, []))

    rows = sorted(capture_index.read_histories(spark, f"{tmp_path}/index").collect())
    keys = [
        (capture_index.url_key(url), f"{captured_at:%Y%m%d%H%M%S}", str(page_id))
        for page_id, url, _, captured_at in pages
    ]
    capture_counts = Counter()
    for position, (row, key) in enumerate(zip(rows, sorted(keys), strict=True)):
        capture_counts[row.url_key] += 1
        assert (row.url_key, row.timestamp, str(row.page_id)) == key
        assert (row.position, row.capture_number) == (
            position,
            capture_counts[row.url_key],
        )


def test_index_is_not_broadcast_based_on_manifest_size(spark, tmp_path):
    warc.write_archives(
        create_pages_df(spark, [(1, "http://example.org", "")]), str(tmp_path)
    )
    histories_df = capture_index.read_histories(spark, f"{tmp_path}/index")
    joined_df = histories_df.join(spark.range(10**12).toDF("page_id"), "page_id")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_read_records_rejects_truncated_and_corrupted_records():
    record = warc_format.compress_record({"WARC-Type": "response"}, b"content")
    # Both inputs are deliberately invalid: one is truncated, the other has a modified payload.
    modified_record = gzip.compress(
        gzip.decompress(record).replace(b"content", b"contempt")
    )
    for corrupted_data in (record + record[:-3], modified_record):
        with pytest.raises(ValueError):
            list(warc_format.read_records(io.BytesIO(corrupted_data)))


def test_empty_table_round_trips(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), str(tmp_path))
    assert warc.read_captures(spark, str(tmp_path)).isEmpty()


def test_archived_pages_query_covers_every_page(spark, small_sample):
    expected = expected_records(read(spark, small_sample, "pages").collect())
    assert to_multiset(
        described(queries.archived_pages(spark, small_sample))
    ) == to_multiset(expected)
