"""Streaming jobs produce the same result regardless of batching, row order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from quadrangle.catalog import all_jobs, expand_sql, plain_sql
from quadrangle.plans.graduation.registry import get_or_create_registry
from quadrangle.sources import tables
from quadrangle.sources.extracts import MissingColumnsError
from quadrangle.sources.folders import find_paths
from quadrangle.sources.schemas import CALLS_SCHEMA
from quadrangle.sources.tables import Table
from quadrangle.streaming import billing, ledger
from quadrangle.streaming.billing import (
    join_follow_up_calls,
    stream_billing_status,
    stream_calls_after_arrears,
)
from quadrangle.streaming.calls import (
    stream_call_landing,
    stream_calls_per_contact,
    stream_campus_daily_calls,
)
from quadrangle.streaming.episodes import stream_call_episodes
from quadrangle.streaming.graduation import (
    stream_candidate_registration,
    stream_registry_release,
)
from quadrangle.streaming.ledger import Ledger, collect_days, read_ledger
from quadrangle.streaming.runtime import run_stream
from tests.messy import generate_messy_extracts
from tests.support import (
    to_arrow_table,
    assert_rows,
    assert_same_table,
    append_extract_file,
    drop_column,
    sorted_rows,
    run_sql,
    stopped_before_writing,
    make_df,
    write_extracts,
)

# Maps each streaming job to its source extracts and the last table it writes in a micro-batch.
STREAMS = {
    "stream_call_landing": (["chamadas"], "quarantine"),
    "stream_calls_per_contact": (["chamadas"], "callers"),
    "stream_campus_daily_calls": (["chamadas"], "days"),
    "stream_call_episodes": (["chamadas"], "episodes"),
    "stream_billing_status": (["sit_financeira"], "statuses"),
    "stream_calls_after_arrears": (["sit_financeira", "chamadas"], "follow_ups"),
    "stream_candidate_registration": (
        ["pres_201", "ead_192", "ead_201"],
        "cadastradas",
    ),
    "stream_registry_release": (["colacao_paginas"], "cadastradas"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_batching_order_and_restarts(
    spark, messy_dir, tmp_path, name
):
    sources, last_table = STREAMS[name]
    extracts = {
        extract: random.Random(9).sample(rows, len(rows))
        for extract, rows in generate_messy_extracts().items()
    }

    def run():
        return all_jobs()[name](
            spark, f"{tmp_path}/in", files_per_batch=1, output_dir=f"{tmp_path}/out"
        )

    for extract, rows in extracts.items():
        append_extract_file(
            tmp_path / "in", extract, rows[::3] if extract in sources else rows
        )
    run()
    for extract in sources:
        append_extract_file(tmp_path / "in", extract, extracts[extract][1::3])
        append_extract_file(tmp_path / "in", extract, extracts[extract][2::3])
    with stopped_before_writing(last_table):
        run()
    expected = run_sql(plain_sql(name), messy_dir)
    assert expected.num_rows > 0
    assert_same_table(run(), expected)


def test_every_call_is_written_to_a_day_partition_or_quarantined(
    spark, messy_dir, tmp_path
):
    landed = stream_call_landing(spark, messy_dir, output_dir=str(tmp_path))
    quarantine = read_ledger(spark, f"{tmp_path}/call_landing/quarantine")
    assert all("/day=2020-" in path for path in landed.inputFiles())
    assert set(sorted_rows(quarantine, "reason")) == {
        ("missing_start",),
        ("negative_duration",),
    }
    all_calls = run_sql("SELECT DISTINCT call_id FROM chamadas", messy_dir)
    assert_same_table(
        landed.select("call_id").union(quarantine.select("call_id")), all_calls
    )


def test_ledger_reads_only_requested_day_partitions(spark, tmp_path):
    def make_calls(day):
        return make_df(
            spark,
            "id int, at timestamp_ntz",
            [(n, day and datetime(2020, 1, day)) for n in range(9)],
        )

    call_ledger = Ledger(spark, str(tmp_path), make_calls(1).schema, ["id", "at"], "at")
    new_counts = [
        call_ledger.admit(make_calls(day), f"batch-{n}").count()
        for n, day in enumerate([1, 2, None, 3, 2, None])
    ]
    assert new_counts == [9, 9, 9, 9, 0, 0]
    second_day_calls = call_ledger.on(collect_days(make_calls(2), "at"))
    assert_same_table(second_day_calls, make_calls(2))
    assert len(second_day_calls.inputFiles()) == 1


def test_file_listing_per_batch_is_constant_and_late_calls_do_not_rescan_history(
    spark, tmp_path, monkeypatch
):
    path_counts, original_admit = [], Ledger.admit

    def find_and_count_paths(spark, pattern):
        paths = find_paths(spark, pattern)
        path_counts[-1:] = [count + len(paths) for count in path_counts[-1:]]
        return paths

    def start_counter_and_admit(self, batch, label):
        path_counts.extend([0] if self.path.endswith("/calls") else [])
        return original_admit(self, batch, label)

    def make_call_on_day(call_id, caller, day, load_day):
        timestamps = {
            "started_at": datetime(2020, 1, day),
            "loaded_at": datetime(2020, 1, load_day),
        }
        return {"call_id": call_id, "contact_identifier": caller, **timestamps}

    def run():
        return stream_campus_daily_calls(
            spark, f"{tmp_path}/in", files_per_batch=1, output_dir=f"{tmp_path}/out"
        )

    for module in (ledger, tables):
        monkeypatch.setattr(module, "find_paths", find_and_count_paths)
    monkeypatch.setattr(Ledger, "admit", start_counter_and_admit)
    append_extract_file(
        tmp_path / "in",
        "alunos",
        [{"alucod": ord(cpf), "alucpf_weon": cpf, "iunicodempresa": 1} for cpf in "ab"],
    )
    for day in range(1, 9):
        append_extract_file(
            tmp_path / "in", "chamadas", [make_call_on_day(day, "a", day, day)]
        )
    run()
    # Skip the first batches, which find no saved totals yet, and the last, whose count includes reading the result.
    assert len(path_counts) == 8 and len(set(path_counts[2:-1])) == 1

    for path in (tmp_path / "out/campus_daily_calls/calls").rglob("*.parquet"):
        path.write_text("made unreadable on purpose")
    append_extract_file(
        tmp_path / "in",
        "chamadas",
        [make_call_on_day(20, "a", 1, 20), make_call_on_day(21, "b", 1, 20)],
    )
    assert_rows(run().filter("n_calls > 1"), [(1, date(2020, 1, 1), 3, 2, 1.5)])


def counting_reads(rows, reads):
    """Return the same rows, incrementing the ``reads`` accumulator each time a row is evaluated."""
    count_read_udf = udf(lambda: reads.add(1) or True, "boolean").asNondeterministic()
    return rows.filter(count_read_udf())


def make_unpaid_line(student_id, loaded_at):
    return {"alucod": student_id, "espcod": 101, "loaded_at": loaded_at}


def make_call(call_id, caller, started_at):
    timestamps = {"started_at": started_at, "loaded_at": datetime(2020, 3, 1)}
    return {"call_id": call_id, "contact_identifier": caller, **timestamps}


def test_arrears_stream_reads_batch_at_most_once_per_ledger(
    spark, tmp_path, monkeypatch
):
    reads = {f"batch-{n}": spark.sparkContext.accumulator(0) for n in range(2)}

    def run_and_count_reads(stream, folder, save_batch, every):
        run_stream(
            stream,
            folder,
            lambda batch, label: save_batch(counting_reads(batch, reads[label]), label),
            every,
        )

    monkeypatch.setattr(billing, "run_stream", run_and_count_reads)
    append_extract_file(
        tmp_path, "alunos", [{"alucod": 1, "espcod": 101, "alucpf_weon": "a"}]
    )
    for day in (1, 2):
        append_extract_file(
            tmp_path, "sit_financeira", [make_unpaid_line(1, datetime(2020, 1, day))]
        )
        append_extract_file(
            tmp_path, "chamadas", [make_call(day, "a", datetime(2020, 1, 3))]
        )
    assert (
        stream_calls_after_arrears(spark, str(tmp_path), files_per_batch=1).count() == 4
    )
    assert [count.value for count in reads.values()] == [4, 2]


def test_notices_and_calls_are_read_once_and_joined_without_broadcast(
    spark, broadcast_joins
):
    ts = datetime(2020, 1, 1)
    reads = [spark.sparkContext.accumulator(0) for _ in range(3)]
    notices = make_df(
        spark, "alucod long, espcod long, notice_at timestamp_ntz", [(1, 101, ts)]
    )
    calls = make_df(
        spark,
        "call_id long, contact_identifier string, started_at timestamp_ntz",
        [(7, "a", ts)],
    )
    callers = make_df(
        spark, "alucod long, espcod long, contact_identifier string", [(1, 101, "a")]
    )
    follow_ups = join_follow_up_calls(
        *map(counting_reads, (notices, calls, callers), reads), timedelta(days=7)
    )
    assert_rows(follow_ups, [(1, 101, ts, 7, ts)])
    assert [count.value for count in reads] == [1, 1, 1]
    # Spark is free to choose the join strategy only for the enrolment lookup.
    assert all("alucod" in join for join in broadcast_joins(follow_ups))


@pytest.mark.parametrize("late", ["sit_financeira", "chamadas", None])
def test_follow_ups_are_emitted_exactly_once_with_nulls_duplicates_and_empty_first_file(
    spark, tmp_path, late
):
    ts = datetime(2020, 1, 1)
    week = timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    student_cpfs = [(1, "a"), (1, "a"), (1, "b"), (2, ""), (2, None), (None, "a")]
    calls = [
        (1, "a", ts),
        (1, "a", ts),
        (2, "b", ts + week - epsilon),
        (None, "a", ts + epsilon),
        (3, "a", ts + week),
    ]
    calls += [
        (4, "a", ts - epsilon),
        (5, "a", None),
        (6, "", ts),
        (7, None, ts),
        (8, "c", ts),
    ]
    sources = {
        "sit_financeira": [
            make_unpaid_line(*line)
            for line in [(1, ts), (1, ts), (1, None), (2, ts), (None, ts)]
        ],
        "chamadas": [make_call(*call) for call in calls],
    }
    append_extract_file(
        tmp_path / "in",
        "alunos",
        [{"alucod": n, "espcod": 101, "alucpf_weon": cpf} for n, cpf in student_cpfs],
    )
    for empty_source in (late, None):
        for source, rows in sources.items():
            append_extract_file(
                tmp_path / "in", source, [] if source == empty_source else rows
            )
        follow_ups = stream_calls_after_arrears(
            spark, f"{tmp_path}/in", output_dir=f"{tmp_path}/out"
        )
    assert_rows(
        follow_ups,
        [
            (1, 101, ts, 1, ts),
            (1, 101, ts, 2, ts + week - epsilon),
            (1, 101, ts, None, ts + epsilon),
        ],
    )


def test_batch_cleans_up_intermediate_checkpoints(spark, messy_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    stream_registry_release(spark, messy_dir, output_dir=str(tmp_path))
    assert set(checkpoint_dir.glob("*/*")) == paths_before


def test_stream_reads_each_load_once_and_rejects_replaced_extract(spark, tmp_path):
    def run():
        return stream_calls_per_contact(
            spark, f"{tmp_path}/in", output_dir=f"{tmp_path}/out"
        )

    extract = Table(spark, f"{tmp_path}/in/chamadas.parquet")
    calls = spark.createDataFrame(
        to_arrow_table("chamadas", [{"contact_identifier": "a"}]), CALLS_SCHEMA
    )
    extract.replace(calls)
    assert sorted_rows(run(), "qtd_chamadas") == [(1,)]
    extract.append(calls, "second")
    assert sorted_rows(run(), "qtd_chamadas") == [(2,)]
    extract.replace(calls)
    with pytest.raises(ValueError, match="replaced"):
        run()


def test_stream_raises_on_missing_column(spark, tmp_path):
    drop_column(write_extracts(tmp_path), "sit_financeira", "tempo_pagamento")
    with pytest.raises(MissingColumnsError, match="tempo_pagamento"):
        stream_billing_status(spark, str(tmp_path))


def test_late_call_merges_two_episodes(spark, tmp_path):
    def make_call_on_day(day, loaded_at):
        timestamps = {"started_at": datetime(2020, 1, day, 9), "loaded_at": loaded_at}
        return {
            "call_id": day,
            "contact_identifier": "a",
            "duration_s": 10,
            **timestamps,
        }

    def run():
        return stream_call_episodes(
            spark, f"{tmp_path}/in", output_dir=f"{tmp_path}/out"
        )

    assert run().isEmpty()
    append_extract_file(
        tmp_path / "in",
        "chamadas",
        [
            make_call_on_day(1, datetime(2020, 1, 2)),
            make_call_on_day(3, datetime(2020, 1, 4)),
        ],
    )
    assert run().count() == 2
    append_extract_file(
        tmp_path / "in",
        "chamadas",
        [
            make_call_on_day(2, datetime(2023, 1, 1)),
            make_call_on_day(1, datetime(2020, 1, 2)),
        ],
    )
    assert_rows(run(), [("a", datetime(2020, 1, 1, 9), datetime(2020, 1, 3, 9), 3, 30)])


def test_long_running_stream_ingests_files_until_stopped(spark, tmp_path):
    callers = Table(spark, f"{tmp_path}/out/calls_per_contact/callers")
    with ThreadPoolExecutor(1) as pool:
        options = {"every": "200 milliseconds", "output_dir": f"{tmp_path}/out"}
        future = pool.submit(
            stream_calls_per_contact, spark, f"{tmp_path}/in", **options
        )
        try:
            for n_files in (1, 2):
                append_extract_file(
                    tmp_path / "in", "chamadas", [{"contact_identifier": "a"}]
                )
                deadline = time.monotonic() + 120
                while len(callers.labels()) < n_files:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted_rows(callers.read(), "qtd_chamadas") == [(2,)]
    assert (
        "RocksDB"
        in (tmp_path / "out/calls_per_contact/checkpoint/offsets/0").read_text()
    )


def test_streamed_candidates_are_written_to_registry(spark, messy_dir, tmp_path):
    stream_candidate_registration(spark, messy_dir, output_dir=str(tmp_path))
    expected = run_sql(
        expand_sql(
            "-- uses: registry_load\nSELECT * EXCLUDE (is_new) FROM registry_load"
        ),
        messy_dir,
    )
    assert_same_table(
        get_or_create_registry(spark, messy_dir, str(tmp_path)).read(), expected
    )


def test_streamed_releases_update_only_ativo(spark, messy_dir, tmp_path):
    stream_registry_release(spark, messy_dir, output_dir=str(tmp_path))
    expected_sql = """-- uses: stream_registry_release
        SELECT * REPLACE (CASE WHEN ra IN (SELECT ra FROM stream_registry_release) THEN 1 ELSE ativo END AS ativo)
        FROM cadastradas"""
    expected = run_sql(expand_sql(expected_sql), messy_dir)
    assert_same_table(
        get_or_create_registry(spark, messy_dir, str(tmp_path)).read(), expected
    )
