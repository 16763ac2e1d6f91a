"""WARC archive and capture index tests. All pages are synthetic; some deliberately mimic WARC syntax or are corrupted."""

import gzip
import io
from collections import Counter
from datetime import datetime
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoal.errors import DataError
from shoal.llm import plain_sql, queries
from shoal.llm.capture_index import build_capture_index, loser_tree_merge
from shoal.llm.warc import read_archives, write_archives
from shoal.llm.warc_records import read_records
from tests.llm.support import make_rng, random_text, with_conflicting_columns
from tests.support.tables import assert_result_equal

PAGE_SCHEMA = "page_id long, url string, html string"


def test_query_matches_reference_sql(spark, folder, expected):
    actual = queries.archived_captures(spark, folder)
    expected_table = expected.sql(plain_sql.ARCHIVED_PAYLOADS_SQL)
    assert_result_equal(actual.select(expected_table.column_names), expected_table)


def test_round_trip_with_revisits(spark, tmp_path, spread_out):
    shared_html = "é" * 500
    small_html = "x" * 999
    large_html = random_text(make_rng(), 100_000)
    originals = [
        (1, None, None),
        (2, "", ""),
        (3, "x://a/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (4, "", large_html),
    ]
    originals += [
        (5, "x://a", small_html),
        (6, "x://a", small_html),
        (500, "x://é", shared_html),
        (500, "x://é", shared_html),
    ]
    revisits = [
        (page_id, "x://b", shared_html) for page_id in (None, -7, *range(100, 300))
    ]
    archive_dir = tmp_path / "with space"
    pages = with_conflicting_columns(
        spark.createDataFrame(originals + revisits, PAGE_SCHEMA)
    )
    write_archives(pages, str(archive_dir), file_bytes=20_000)
    (archive_dir / "failed-attempt.warc.gz").write_bytes(b"half a file")

    actual = read_archives(spark, str(archive_dir), payloads=True)
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in originals]
    expected_rows = [
        (page_id, "response", len(data), sha1(data).hexdigest(), None, data)
        for page_id, data in payloads
    ]
    expected_rows += [
        (page_id, "revisit", 1000, sha1(shared_html.encode()).hexdigest(), 500, None)
        for page_id, *_ in revisits
    ]
    assert_result_equal(
        actual.drop("url", "date", "file", "offset", "length"), expected_rows
    )

    headers = {}
    for row in actual.collect():
        record = gzip.decompress(
            (archive_dir / row.file).read_bytes()[row.offset :][: row.length]
        )
        version, *fields = record.partition(b"\r\n\r\n")[0].decode().split("\r\n")
        headers[row.page_id] = dict(field.split(": ", 1) for field in fields)
        assert (
            version == "WARC/1.1"
            and headers[row.page_id]["WARC-Type"] == row.record_type
        )
    assert headers[100]["WARC-Refers-To"] == headers[500]["WARC-Record-ID"]


def test_capture_dates_corrupt_archives_and_empty_input(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "x://a", "page", datetime(2025, 3, 4, 5))],
        f"{PAGE_SCHEMA}, fetched timestamp_ntz",
    )
    write_archives(pages, str(tmp_path / "one"), time_column="fetched")
    assert (
        read_archives(spark, str(tmp_path / "one")).first().date
        == "2025-03-04T05:00:00Z"
    )
    [archive] = (path.read_bytes() for path in tmp_path.glob("one/*.warc.gz"))
    for corrupt_archive in (
        archive[:-9],
        gzip.compress(gzip.decompress(archive).replace(b"page\r", b"rage\r")),
    ):
        with pytest.raises(DataError):
            list(read_records(io.BytesIO(corrupt_archive)))
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert_result_equal(
        build_capture_index(read_archives(spark, str(tmp_path / "none"))), []
    )


@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted)))
def test_loser_tree_merge_is_stable(runs):
    expected_order = sorted(
        (key, run_index) for run_index, run in enumerate(runs) for key in run
    )
    assert list(loser_tree_merge(runs)) == [
        run_index for _, run_index in expected_order
    ]


def test_captures_are_ordered_across_runs_and_range_partitions(
    spark, spread_out, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    url_keys = {
        "https://www.Example.org:443/a?b#c": "org,example)/a?b",
        "http://user@example.org/a?b": "org,example)/a?b",
        "http://example.org": "org,example)/",
        "http://m.example.org/é": "org,example,m)/é",
        "example.com/A": "com,example)/A",
        None: ")/",
    }
    dates = [None, "2024-12-31T23:59:59Z", "2025-01-01T00:00:00Z"]
    rng = make_rng()
    rows = [
        (int(page_id), list(url_keys)[page_id % 6], dates[rng.integers(3)])
        for page_id in rng.integers(-300, 300, 600)
    ]
    rows += [(None, None, None), (2**63 - 1, None, None), (-(2**63), None, None)]
    captures = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, date string")
    )
    actual = build_capture_index(
        captures.selectExpr("*", "'old' AS position"), run_bytes=3000
    )

    capture_counts, expected_rows = Counter(), []
    for page_id, url, date in sorted(
        rows,
        key=lambda row: (url_keys[row[1]], row[2] or "", row[0] is not None, row[0]),
    ):
        capture_counts[url_keys[url]] += 1
        expected_rows.append(
            (
                len(expected_rows),
                url_keys[url],
                date,
                page_id,
                capture_counts[url_keys[url]],
            )
        )
    assert_result_equal(
        actual.select("position", "url_key", "date", "page_id", "capture_number"),
        expected_rows,
    )
