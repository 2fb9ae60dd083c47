"""Tests for the remote service and its polled pages. The service, URL and token are fake; no requests are sent."""

import io
import json
import urllib.request
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quadrangle.catalog import plain_sql
from quadrangle.plans.remote.incremental import extract_new_records
from quadrangle.plans.remote.mirror import remote_mirror_upsert
from quadrangle.plans.remote.records import remote_created_after
from quadrangle.sources.schemas import TEXT, build_schema
from tests.messy import generate_messy_extracts
from tests.support import (
    assert_rows,
    assert_same_table,
    final_plan,
    run_sql,
    stopped_before_writing,
    write_extracts,
)

RECORD_SCHEMA = build_schema(sys_id=TEXT, u_cpf=TEXT)


def make_records(n):
    return [
        {"sys_id": f"id{i}", "u_cpf": [None, "", " ", "007"][i % 4]} for i in range(n)
    ]


def make_fake_service(
    rows,
    fetch_page=lambda rows, offset, limit: json.dumps(
        {"result": rows[offset : offset + limit]}
    ),
):
    return SimpleNamespace(
        connections=3,
        total=lambda: len(rows),
        page=lambda offset, limit: fetch_page(rows, offset, limit),
        created_after=lambda since: make_fake_service(
            [row for row in rows if row["sys_created_on"] > str(since)]
        ),
    )


def write_poll_extracts(data_dir, *bodies):
    """Write each response body as a single-page poll and return the data directory."""
    defaults = {"fetched_at": datetime(2020, 8, 1), "http_status": 200}
    pages = [
        defaults | {"page_id": i, "fetch_id": i, "body": body}
        for i, body in enumerate(bodies)
    ]
    return write_extracts(data_dir, colacao_paginas=pages)


def test_incremental_extract_loads_records_exactly_once_at_watermark_boundary(
    spark, tmp_path
):
    timestamps = [
        "2020-01-01 00:00:00",
        "soon",
        "2020-02-01 10:00:00",
        "2020-02-01 10:00:00",
        "2020-03-01 00:00:00",
    ]
    rows = [
        {"sys_id": f"id{i}", "sys_created_on": timestamp}
        for i, timestamp in enumerate(timestamps)
    ]

    def run_extract(n_records, day):
        return extract_new_records(
            spark,
            make_fake_service(rows[:n_records]),
            f"{tmp_path}/landed",
            date(2020, 4, day),
        )

    assert run_extract(3, 1).inputFiles() == run_extract(3, 2).inputFiles()
    with stopped_before_writing("landed"):
        run_extract(5, 3)
    expected = [
        ("id2", date(2020, 4, 1)),
        ("id3", date(2020, 4, 4)),
        ("id4", date(2020, 4, 4)),
    ]
    assert_rows(run_extract(5, 4).select("sys_id", "run_date"), expected)


def test_mirror_upsert_is_independent_of_poll_order_and_batching(
    spark, messy_dir, tmp_path
):
    extracts = generate_messy_extracts()
    for batch_id, fetch_ids in enumerate([range(20, 30), range(0, 12), range(8, 25)]):
        pages = [
            page
            for page in extracts["colacao_paginas"]
            if page["fetch_id"] in fetch_ids
        ]
        data_dir = write_extracts(
            tmp_path / str(batch_id), colacao=extracts["colacao"], colacao_paginas=pages
        )
        mirror_df = remote_mirror_upsert(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert_same_table(mirror_df, run_sql(plain_sql("remote_mirror_upsert"), messy_dir))


def test_created_after_filter_is_exclusive_and_pushed_down(spark, messy_dir):
    filtered_df = remote_created_after(
        spark, messy_dir, since=datetime(2020, 3, 8, 2, 30)
    )
    assert "GreaterThan(sys_created_on" in final_plan(filtered_df)
    assert_rows(filtered_df.agg(F.min("created_at")), [(datetime(2020, 3, 9, 10),)])
