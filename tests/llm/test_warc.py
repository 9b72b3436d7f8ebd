import gzip
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    query_duckdb,
    make_df,
    with_colliding_columns,
    write_corpus,
)
from tillbook.llm import capture_index, queries, statements, warc
from tillbook.llm.warc_records import compress_gzip_member, read_captures, url_key

# This wall-clock time falls in a DST gap in the test session's time zone.
CRAWL_TIME = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
PAYLOADS = (
    *EDGE_CASE_TEXTS,
    "é" * 50,
    "y" * 99,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5,
)
PAGES = [
    (50 - n, f"https://example.org/{n % 4}", html)
    for n, html in enumerate(PAYLOADS * 3)
]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(capture_index.merge_runs(runs)) == sorted(
        entry for run in runs for entry in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("", ")/"),
    ],
)
def test_url_key_canonicalises_urls(url, key):
    assert url_key(url) == key


def test_duplicate_payloads_become_revisits_of_lowest_id(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, pages=[*PAGES, PAGES[-1], PAGES[6], (None, None, "é" * 50)]
    )
    columns, rows = query_duckdb(corpus_dir, statements.ARCHIVED_PAYLOADS_SQL)
    assert Counter(row[3] for row in rows)["revisit"] == 7
    assert_rows_equal(
        queries.warc_capture_histories(spark, corpus_dir).select(columns), rows
    )


def test_pages_round_trip_through_standard_warc_files(spark, tmp_path):
    safe_rows = [*PAGES, PAGES[-1], (None, "http://example.org/ü", "é" * 50)]
    safe_rows.append((-1, "urn:big", "z" * 2**24))
    unsafe_rows = [(60, None, "a"), (61, "http://example.org/a b\r\nWARC-Type: x", "b")]
    pages = with_colliding_columns(
        make_df(spark, safe_rows + unsafe_rows, TABLE_SCHEMAS["pages"])
    )
    warc_dir = str(tmp_path / "w")
    warc.write_archives(pages, warc_dir, CRAWL_TIME, records_per_archive=9)
    escaped_rows = [
        (60, "about:blank", "a"),
        (61, "http://example.org/a%20b%0D%0AWARC-Type:%20x", "b"),
    ]
    assert_rows_equal(
        warc.read_pages(spark, warc_dir),
        [(n, url, html or "") for n, url, html in safe_rows + escaped_rows],
    )

    archives = {
        path.name: path.read_bytes() for path in Path(warc_dir).glob("*.warc.gz")
    }
    assert len(archives) >= 4
    assert all(
        gzip.decompress(content).endswith(b"\r\n\r\n") for content in archives.values()
    )
    for record in warc.read_records(spark, warc_dir).drop("payload").collect():
        member = archives[Path(record.archive).name][record.offset :][: record.length]
        header = f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\nWARC-Record-ID: {record.record_id}"
        header += "\r\nWARC-Date: 2025-03-09T02:30:00Z"
        assert gzip.decompress(member).startswith(header.encode())
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        warc.write_archives(pages.limit(1), warc_dir, CRAWL_TIME)


def test_rejects_corrupt_archives():
    # A synthetic record, deliberately corrupted below once per failure mode.
    record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: a\r\n"
        b"WARC-Date: 2025-01-01T00:00:00Z\r\n%bContent-Length: 20\r\n\r\n"
        b"HTTP/1.1 200 OK\r\n\r\nx\r\n\r\n"
    )
    valid_member = compress_gzip_member(record % b"")
    assert [
        capture["payload"] for capture in read_captures(memoryview(valid_member * 2))
    ] == [b"x", b"x"]
    corrupt_archives = {
        "cut off": valid_member + valid_member[:-1],
        "not valid gzip": valid_member + b"junk",
        "exactly one": compress_gzip_member(record % b"" * 2),
        "another digest": compress_gzip_member(
            record % (b"WARC-Payload-Digest: sha256:%064d\r\n" % 0)
        ),
    }
    for expected_error, archive in corrupt_archives.items():
        with pytest.raises(ValueError, match=expected_error):
            list(read_captures(memoryview(archive)))


def test_capture_histories_are_sorted_across_archives_and_ranges(spark, tmp_path):
    rng = random.Random(4)
    url_paths = [
        "hot" if n % 3 == 0 else rng.choice("abcdeéz中🙂～") for n in range(300)
    ]
    rows = [
        (
            n,
            f"http://example.org/{url_path}",
            rng.choice("xy"),
            CRAWL_TIME + timedelta(rng.randrange(20)),
        )
        for n, url_path in enumerate(url_paths)
    ]
    pages = make_df(spark, rows, f"{TABLE_SCHEMAS['pages']}, seen timestamp")
    warc_dir = str(tmp_path / "w")
    warc.write_archives(
        pages, warc_dir, CRAWL_TIME, records_per_archive=25, time_column="seen"
    )
    index = capture_index.merge_index(
        capture_index.build_sorted_runs(spark, warc_dir), range_captures=40
    )
    assert max(size for _, size in index.groupBy("_slice").count().collect()) < 60

    expected = []
    capture_counts = Counter()
    last_capture = {}
    for page_id, url, html, time in sorted(
        rows, key=lambda row: (row[1], row[3], row[0])
    ):
        capture_counts[url] += 1
        last_html, last_time = last_capture.get(url, (None, None))
        expected.append((page_id, capture_counts[url], last_time, html != last_html))
        last_capture[url] = html, f"{time:%Y%m%d%H%M%S}"
    histories = capture_index.build_capture_histories(index).orderBy("index_position")
    actual = histories.select(
        "page_id", "capture_number", "previous_timestamp", "changed"
    )
    assert actual.collect() == expected
    assert_rows_equal(histories.select("index_position"), zip(range(1, len(rows) + 1)))
