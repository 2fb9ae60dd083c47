"""Tests for lossless WARC round trips and for merging captures into a sorted index."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from quadrangle.llm.capture_index import (
    index_captures,
    loser_tree_merge,
    resolve_revisits,
    url_key,
)
from quadrangle.llm.queries import archived_captures
from quadrangle.llm.storage import mounted_path
from quadrangle.llm.warc import read_archive, write_archives
from tests.llm.support import random_text, read_sample_rows, with_clashing_columns
from tests.support import assert_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
NOON = datetime(2020, 7, 31, 12, tzinfo=UTC)


def expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    response_ids = {
        payload: page_id
        for page_id, payload in sorted(
            payloads, key=lambda row: (row[0] is not None, row)
        )
    }
    for page_id, payload in payloads:
        type_and_ref = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize("n_runs", [1, 2, 3, 7, 16, 33])
def test_loser_tree_merge_is_stable(n_runs):
    rng = random.Random(n_runs)
    runs = [
        sorted((rng.randrange(20), run) for _ in range(rng.choice([0, 1, 40])))
        for run in range(n_runs)
    ]
    merged = loser_tree_merge([iter(run) for run in runs], itemgetter(0))
    assert list(merged) == sorted(row for run in runs for row in run)


def test_url_key_canonicalizes_equivalent_urls():
    equivalent_urls = [
        "https://www.Example.org:443/a?y=2&x=1#top",
        "http://guest@example.org./A?x=1&y=2",
    ]
    assert set(map(url_key, equivalent_urls)) == {"org,example)/a?x=1&y=2"}
    assert list(map(url_key, ["", "m.example.org:8080"])) == [
        ")/",
        "org,example,m:8080)/",
    ]


def test_edge_case_pages_round_trip_losslessly(spark, tmp_path):
    # A payload that mimics a WARC record, and a URL that attempts header injection.
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    injected_url = "http://é.example/\r\nWARC-Type: revisit"
    texts = [
        None,
        "",
        "<p>ü🙂</p>",
        "<p>ü🙂</p>",
        nested_record,
        random_text(0, 200_000),
        "twice",
        "twice",
    ]
    urls = [None, "", injected_url, "no address", *["http://example.org/"] * 4]
    rows = [
        *zip([1, 2, 4, 3, 5, 6, 7, 7], urls, texts),
        (None, None, "twice"),
        (None, None, "no id"),
    ]
    pages = with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows))
    manifest = write_archives(
        pages, f"{tmp_path}/with space", captured_at=NOON, archive_bytes=1000
    )
    index = index_captures(manifest.union(manifest))
    assert_rows(
        resolve_revisits(index).select(*REPORT_COLUMNS), list(expected_records(rows))
    )

    records = [
        next(read_archive(row.archive, row.offset))
        for row in index.filter("record_type = 'response'").collect()
    ]
    assert {record.payload.decode() for record in records} == {
        html or "" for *_, html in rows
    }
    assert manifest.count() > 1
    for archive, n_records, n_bytes in manifest.collect():
        content = Path(mounted_path(archive)).read_bytes()
        assert (
            len(content),
            gzip.decompress(content).count(b"\r\nWARC-Record-ID: <urn:uuid:"),
        ) == (n_bytes, n_records)


def test_rerun_with_empty_input_overwrites_manifest(spark, tmp_path):
    pages = make_df(spark, PAGES_SCHEMA, [(1, "http://example.org/", "text")])
    for n_rows in (1, 0):
        manifest = write_archives(pages.limit(n_rows), str(tmp_path), captured_at=NOON)
        assert resolve_revisits(index_captures(manifest)).count() == n_rows


def test_index_is_globally_sorted_with_hot_url_split_across_partitions(
    spark, spread_out, tmp_path
):
    rng = random.Random(0)
    hosts = ["hot" if n % 2 else f"site{rng.randrange(40)}" for n in range(3000)]
    times = [NOON + timedelta(minutes=rng.randrange(500)) for _ in hosts]
    rows = [
        (n, f"http://{host}.example/", str(n % 700), time)
        for n, (host, time) in enumerate(zip(hosts, times))
    ]
    pages = make_df(spark, f"{PAGES_SCHEMA}, fetched_at timestamp", rows)
    index = index_captures(
        write_archives(pages, str(tmp_path), captured_at=NOON), run_rows=100, fan_in=3
    )
    actual = index.orderBy("position").collect()
    expected = sorted(
        (f"example,{host})/", f"{time:%Y%m%d%H%M%S}")
        for host, time in zip(hosts, times)
    )
    assert [(row.url_key, row.timestamp) for row in actual] == expected
    assert len({row.position >> 33 for row in actual if "hot" in row.url}) > 1


def test_read_archive_rejects_truncated_file(spark, tmp_path):
    pages = make_df(
        spark, PAGES_SCHEMA, [(1, "http://example.org/", random_text(0, 500))]
    )
    archive = Path(
        mounted_path(
            write_archives(pages, str(tmp_path), captured_at=NOON).first().archive
        )
    )
    archive.write_bytes(archive.read_bytes()[:-20])
    with pytest.raises(ValueError, match="ends inside"):
        list(read_archive(archive.as_uri()))


def test_archived_captures_matches_reference_on_sample_data(spark, sample):
    expected = expected_records(
        read_sample_rows(sample, "pages", "page_id", "url", "html")
    )
    assert_rows(
        archived_captures(spark, str(sample)).select(*REPORT_COLUMNS), list(expected)
    )
