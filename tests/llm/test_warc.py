"""Tests for WARC round trips, revisit record references and global index ordering."""

import gzip
import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import FileSystem

from riskloom.llm.capture_index import build_index, capture_history, merge_runs, url_key
from riskloom.llm.warc import read_archives, scan_archive, write_archives
from riskloom.sources.workspace import materialize
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support import assert_same_rows, to_tuples

PAGES_SCHEMA = "page_id long, url string, html string, fetched_at timestamp_ntz"
NOON = datetime(2025, 3, 9, 12)
LARGE, ALMOST_LARGE = "é" * 500, "x" * 999

# Synthetic pages, including a payload that mimics a WARC record and a URL that mimics a header.
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", LARGE, NOON),
    (2, "http://a.example/2", LARGE, NOON),
    (9, "http://a.example/9", LARGE, datetime(2025, 3, 9, 2, 30)),
    (9, "http://a.example/9", LARGE, datetime(2025, 3, 9, 2, 30)),
    (None, "http://a.example/none", LARGE, NOON),
    (3, "http://b.example/", ALMOST_LARGE, NOON),
    (4, "http://b.example/", ALMOST_LARGE, None),
    (5, None, None, NOON),
    (6, "", "", NOON),
    (7, "http://c.example/a b\r\nWARC-Type: ü", "\r\n\r\nWARC/1.1\r\n\r\n\x00", NOON),
    (-8, "not a url", prose(1, 100_000), NOON),
]
HOT_URL = "https://www.hot.example/news/"
VISITS = [
    (100 + n, HOT_URL, f"visit {n}", NOON + timedelta(hours=hours))
    for n, hours in enumerate(random.Random(1).choices(range(50), k=120))
]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    pages_df = with_conflicting_columns(
        table(spark, EDGE_CASE_PAGES + VISITS, PAGES_SCHEMA)
    )
    return write_archives(
        pages_df, str(tmp_path_factory.mktemp("crawl 1")), file_records=25
    )


@pytest.fixture(scope="module")
def index(manifest):
    return materialize(build_index(manifest))


def test_payloads_round_trip(manifest):
    expected = [
        (page[0], (page[2] or "").encode()) for page in EDGE_CASE_PAGES + VISITS
    ]
    assert_same_rows(
        to_tuples(read_archives(manifest).select("page_id", "payload")), expected
    )


def test_large_duplicates_are_revisits_of_max_page_id(index):
    def build_expected_entry(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 9
        type_and_reference = ("revisit", 9) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    expected = [
        build_expected_entry(page[0], page[2]) for page in EDGE_CASE_PAGES + VISITS
    ]
    assert_same_rows(to_tuples(index.select(index.columns[:5])), expected)


def test_index_is_globally_sorted_and_splits_hot_url_across_shards(index):
    entries = index.orderBy("shard", "line").collect()
    keys = [(entry.url_key, entry.captured_at, entry.page_id) for entry in entries]
    assert keys == sorted(keys)
    assert len({entry.shard for entry in entries if entry.url == HOT_URL}) > 4
    capture_times = {entry.page_id: entry.captured_at for entry in entries}
    assert (capture_times[9], capture_times[4]) == (
        "2025-03-09T02:30:00Z",
        "1970-01-01T00:00:00Z",
    )


def test_capture_history_locates_records_in_chronological_order(index):
    history = capture_history(index, "http://HOT.example:80/news#top").collect()
    sorted_visits = sorted(VISITS, key=lambda visit: (visit[3], visit[0]))
    payloads = [
        next(scan_archive(entry.file, entry.offset))["payload"] for entry in history
    ]
    assert payloads == [visit[2].encode() for visit in sorted_visits]


def test_archives_are_valid_gzip_and_truncation_is_detected(manifest, tmp_path):
    assert all(row.records <= 25 for row in manifest.collect())
    archive_bytes = Path(manifest.first().file.removeprefix("file:")).read_bytes()
    assert gzip.decompress(archive_bytes).startswith(b"WARC/1.1\r\nWARC-Type: re")
    (tmp_path / "cut.warc.gz").write_bytes(archive_bytes[:-5])
    with pytest.raises(ValueError, match="ends within"):
        list(scan_archive(str(tmp_path / "cut.warc.gz")))


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        build_index(
            write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@www.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_url(url, key):
    assert url_key(url) == key


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_merge_runs_produces_sorted_output(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_scan_archive_resolves_s3a_uri(tmp_path, monkeypatch):
    stub_archive = tmp_path / "empty.warc.gz"
    stub_archive.touch()
    filesystems = {"s3://bucket/crawl%201/a.warc.gz": FileSystem.from_uri(stub_archive)}
    monkeypatch.setattr(
        "riskloom.llm.warc.FileSystem", SimpleNamespace(from_uri=filesystems.pop)
    )
    assert (
        list(scan_archive("s3a://bucket/crawl 1/a.warc.gz")) == [] and not filesystems
    )
