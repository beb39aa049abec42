"""Tests for WARC archive round trips, and for the merged capture index against a reference sort."""

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from itemlens.llm import jobs
from itemlens.llm.capture_index import build_capture_histories, merge_sorted_runs
from itemlens.llm.warc import list_archive_files, read_captures, write_archive
from itemlens.llm.warc_records import url_key
from tests.llm.corpora import row_counts, generate_text, add_conflicting_columns
from tests.support import timestamp_for_day, frame, runs


def pages(spark, rows):
    return add_conflicting_columns(
        frame(spark, rows, "page_id bigint, url string, html string, fetched timestamp")
    )


def reference_records(rows) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    sorted_payloads = sorted(payloads, key=lambda row: (row[0] is None, row[0] or 0))
    first_ids = {payload: page_id for page_id, payload in reversed(sorted_payloads)}
    return Counter(
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        + (
            ("revisit", first_ids[payload])
            if len(payload) >= 100 and first_ids[payload] != page_id
            else ("response", None)
        )
        for page_id, payload in payloads
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=9))
def test_loser_tree_merge_is_stable(sorted_runs):
    assert list(merge_sorted_runs(sorted_runs)) == sorted(
        (value, n) for n, run in enumerate(sorted_runs) for value in run
    )


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://me@WWW.Example.org:443/A/b?z=1&a=2#top", "org,example)/a/b?a=2&z=1"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalisation(url, key):
    assert url_key(url) == key


def test_archive_round_trips_edge_case_pages(either, tmp_path):
    # Synthetic payload that mimics record boundaries and injected headers.
    injection = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0é"
    htmls = [
        None,
        "",
        injection,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        generate_text(1, 60_000),
        *[generate_text(2, 40)] * 80,
    ]
    rows = [
        (100 - n, f"http://a.example/{n}", html, None) for n, html in enumerate(htmls)
    ]
    rows += [
        (None, None, "é" * 50, None),
        (-1, "http://b/ é\r\nWARC-Type: revisit", "", timestamp_for_day(1)),
        *[rows[5]] * 2,
    ]
    files_df = write_archive(
        pages(either, rows),
        str(tmp_path / "my pages"),
        time_col="fetched",
        file_bytes=5000,
    )
    captures_df = read_captures(files_df)

    assert files_df.count() > 2
    actual = row_counts(
        captures_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == reference_records((row[0], row[2]) for row in rows)
    html_by_id = {row[0]: (row[2] or "").encode() for row in rows}
    for row in captures_df.collect():
        compressed = (tmp_path / "my pages" / Path(row.file).name).read_bytes()[
            row.offset : row.offset + row.length
        ]
        payload = html_by_id[row.page_id] if row.record_type == "response" else None
        record = gzip.decompress(compressed)
        assert row.payload == payload and record.endswith(
            b"\r\n\r\n%b\r\n\r\n" % (payload or b"")
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        assert row.timestamp == (
            "20240302000000" if row.page_id == -1 else "19700101000000"
        )


def test_histories_are_ordered_when_hot_url_spans_multiple_ranges(spark, tmp_path):
    urls = [
        "http://hot.example/",
        "https://www.HOT.example/#x",
        *(f"http://{host}.example/{{}}" for host in "ahz"),
    ]
    rows = [
        (n, urls[n % 5].format(n % 7), "page", timestamp_for_day(n * 37 % 50))
        for n in range(600)
    ]
    files_df = write_archive(
        pages(spark, rows).repartition(6), str(tmp_path), time_col="fetched"
    )
    index = (
        build_capture_histories(
            read_captures(files_df, with_payload=False), range_rows=50
        )
        .orderBy("position")
        .collect()
    )

    capture_counts, expected = Counter(), []
    for key, _, page_id in sorted(
        (url_key(url), fetched_at, page_id) for page_id, url, _, fetched_at in rows
    ):
        capture_counts[key] += 1
        expected.append((page_id, len(expected), capture_counts[key]))
    assert [
        (row.page_id, row.position, row.capture_number) for row in index
    ] == expected
    assert capture_counts["example,hot)/"] == 240


def test_reads_only_latest_complete_archive_and_detects_truncation(spark, tmp_path):
    write_archive(pages(spark, [(1, "http://a/", "old", None)]), str(tmp_path))
    write_archive(pages(spark, [(2, "http://a/", "new", None)]), str(tmp_path))
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"made-up debris")
    assert row_counts(
        read_captures(list_archive_files(spark, str(tmp_path))), "page_id", "payload"
    ) == {(2, b"new"): 1}

    # Truncate the file to simulate corruption.
    archive_path = (
        tmp_path / Path(list_archive_files(spark, str(tmp_path)).first().file).name
    )
    archive_path.write_bytes(archive_path.read_bytes()[:-5])
    with pytest.raises(PythonException, match="cut short"):
        read_captures(list_archive_files(spark, str(tmp_path))).collect()


def test_empty_table(spark, tmp_path):
    assert build_capture_histories(
        read_captures(write_archive(pages(spark, []), str(tmp_path)), False)
    ).isEmpty()


@runs(jobs.archived_pages)
def test_archived_pages_job_matches_reference(result, data):
    expected = reference_records(
        (row["page_id"], row["html"]) for row in data.rows("pages")
    )
    assert Counter(row[:5] for row in zip(*result.to_pydict().values())) == expected
    ordered = result.sort_by("position").to_pydict()
    assert ordered["position"] == [*range(result.num_rows)] and ordered[
        "url_key"
    ] == sorted(ordered["url_key"])
