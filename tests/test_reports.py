"""Test reports against hand-computed results to catch logic errors shared by a job and its reference SQL."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quadrangle.catalog import plain_sql
from quadrangle.operators.grouping import Quantile
from quadrangle.plans.billing.amounts import (
    billing_amount_outliers,
    course_billing_measures,
)
from quadrangle.plans.billing.arrears import arrears_streaks
from quadrangle.plans.billing.statuses import (
    arrears_outlook,
    billing_status_transitions,
)
from quadrangle.plans.calls import concurrency
from quadrangle.plans.calls.concurrency import peak_concurrent_calls
from quadrangle.plans.calls.workload import consultant_staffing_plan, repeat_call_rate
from quadrangle.plans.enrolments.identity import student_identity_clusters
from quadrangle.plans.graduation.audits import registry_stale_entries
from quadrangle.plans.graduation.duplicates import candidate_name_duplicates
from quadrangle.plans.pilot.selection import match_controls
from quadrangle.plans.quality.losses import source_match_coverage
from tests.support import (
    assert_rows,
    assert_same_table,
    final_plan,
    run_sql,
    make_df,
    write_extracts,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on extracts given as ``{name: rows}``."""
    return lambda job, extracts, **options: job(
        spark, write_extracts(tmp_path, **extracts), **options
    )


def rows(columns, *values, **constants):
    return [dict(zip(columns.split(), row)) | constants for row in values]


def billing(*lines):
    """Build a single-course billing extract from (student, month, paid, amount) tuples."""
    values = [
        (student, month, "Isento" if paid else None, amount)
        for student, month, paid, amount in lines
    ]
    return {
        "sit_financeira": rows(
            "alucod mes_venc tempo_pagamento valor_mens",
            *values,
            espcod=101,
            base="MENS",
        )
    }


def test_paid_or_unbilled_month_ends_arrears_streak(run):
    extracts = billing(
        (1, 1, 0, 10.0),
        (1, 2, 0, None),
        (1, 2, 1, 99.0),
        (1, 3, 1, 10.0),
        (1, 4, 0, 5.0),
        (1, 6, 0, 7.0),
    )
    assert_rows(
        run(arrears_streaks, extracts),
        [(1, 101, 1, 2, 2, 10.0), (1, 101, 4, 4, 1, 5.0), (1, 101, 6, 6, 1, 7.0)],
    )


def test_billing_status_transitions_and_arrears_forecast(run):
    extracts = billing(
        (1, 9, 1, 1.0),
        (1, 10, 1, 1.0),
        (2, 9, 1, 1.0),
        (2, 10, 0, 1.0),
        (3, 9, 0, 1.0),
        (3, 11, 1, 1.0),
    )
    assert_rows(
        run(billing_status_transitions, extracts, last_month=10),
        [
            (9, "Adimplente", "Adimplente", 1, 0.5),
            (9, "Adimplente", "Inadimplente", 1, 0.5),
            (9, "Inadimplente", "Sem cobrança", 1, 1.0),
        ],
    )
    december_df = (
        run(arrears_outlook, extracts, last_month=10)
        .filter("mes_venc = 12")
        .drop("espcod", "mes_venc")
    )
    expected = {
        "Adimplente": 0.25,
        "Inadimplente": 0.25,
        "Parcialmente inadimplente": 0.0,
        "Sem cobrança": 1.5,
    }
    assert_rows(december_df, list(expected.items()))


def test_course_billing_measures_accepts_custom_keys_and_measures(run):
    extracts = billing((1, 1, 1, 10.0), (1, 2, 1, 20.0), (None, 1, 1, 5.0))
    measures = {"latest": F.max("mes_venc"), "p90": Quantile("valor_mens", 0.9)}
    assert_rows(
        run(course_billing_measures, extracts, keys=["alucod"], measures=measures),
        [(1, 2, 19.0)],
    )


def test_amount_with_missing_decimal_point_is_flagged_as_outlier(run):
    extracts = billing(
        (1, 1, 1, 400.0),
        (2, 1, 1, 500.0),
        (3, 1, 1, 45_000.0),
        (4, 1, 1, 0.0),
        (5, 1, 1, -9e9),
    )
    assert_rows(
        run(billing_amount_outliers, extracts), [(3, 101, "MENS", 1, 45_000.0, 500.0)]
    )


def test_adjacent_calls_do_not_overlap_and_calls_are_split_at_midnight(run):
    eleven_pm = datetime(2020, 1, 1, 23)
    calls = [
        (1, eleven_pm.replace(hour=9), 3600),
        (2, eleven_pm.replace(hour=10), 60),
        (3, eleven_pm, 7200),
        (3, eleven_pm, 7200),
    ]
    calls += [(4, eleven_pm.replace(minute=30), 1800), (5, eleven_pm, 0)]
    assert_rows(
        run(
            peak_concurrent_calls,
            {"chamadas": rows("call_id started_at duration_s", *calls, queue_name="q")},
        ),
        [
            (
                "q",
                date(2020, 1, 1),
                2,
                datetime(2020, 1, 1, 23, 30),
                3600.0 + 60 + 3600 + 1800,
            ),
            ("q", date(2020, 1, 2), 1, datetime(2020, 1, 2), 3600.0),
        ],
    )


def test_peak_concurrency_shuffles_calls_and_hourly_aggregates_once_each(run):
    calls = rows(
        "call_id started_at duration_s",
        (1, datetime(2020, 1, 1, 9), 60),
        queue_name="q",
    )
    assert (
        final_plan(run(peak_concurrent_calls, {"chamadas": calls})).count("Exchange")
        == 2
    )


def test_peak_concurrency_skips_incomplete_calls_and_drops_only_exact_duplicates(run):
    nine_am = datetime(2020, 1, 1, 9)
    midnight = datetime(2020, 1, 2)
    minute = timedelta(minutes=1)
    calls = [
        (1, "q", nine_am, 60),
        (1, "q", nine_am, 60),
        (1, "q", nine_am, 90),
        (2, "q", nine_am, 60),
        (1, "", nine_am, 60),
    ]
    calls += [(3, "q", midnight - minute, 120), (3, "q", midnight - 2 * minute, 180)]
    calls += [
        (None, "q", nine_am, 60),
        (4, None, nine_am, 60),
        (5, "q", None, 60),
        (6, "q", nine_am, None),
        (7, "q", nine_am, -1),
    ]
    assert_rows(
        run(
            peak_concurrent_calls,
            {"chamadas": rows("call_id queue_name started_at duration_s", *calls)},
        ),
        [
            ("", date(2020, 1, 1), 1, nine_am, 60.0),
            ("q", date(2020, 1, 1), 3, nine_am, 60.0 + 90 + 60 + 60 + 120),
            ("q", date(2020, 1, 2), 2, midnight, 120.0),
        ],
    )


@pytest.mark.parametrize("limit", [0, 12, 10_000], ids=["all", "some", "none"])
def test_skewed_hours_are_not_collected_and_peaks_are_unchanged(
    spark, spread_out, tmp_path, monkeypatch, limit
):
    rng = random.Random(4)
    captured_dfs = []
    original_fn = concurrency._ordinary_hours
    monkeypatch.setattr(concurrency, "CROWDED_HOUR", limit)
    monkeypatch.setattr(
        concurrency,
        "_ordinary_hours",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )

    def make_call(call_id):
        offset = timedelta(
            minutes=30 * rng.randrange(144), microseconds=rng.choice([-1, 0, 0, 0, 1])
        )
        return (
            call_id,
            rng.choice("pq"),
            datetime(1969, 12, 30) + offset,
            rng.choice([1, 1800, 3600, 5400, 90_000]),
        )

    calls = rows(
        "call_id queue_name started_at duration_s", *map(make_call, range(600))
    )
    data_dir = write_extracts(tmp_path, chamadas=calls + calls[:200])
    assert_same_table(
        peak_concurrent_calls(spark, data_dir),
        run_sql(plain_sql("peak_concurrent_calls"), data_dir),
    )
    assert (
        captured_dfs[0]
        .groupBy(*concurrency.QUEUE_HOUR)
        .count()
        .filter(col("count") > limit)
        .isEmpty()
    )


def test_workload_normalises_cpfs_and_ignores_placeholders(run):
    calls = [
        (1, "7", datetime(2020, 1, 30)),
        (2, "007 ", datetime(2020, 2, 1)),
        (3, "7", datetime(2020, 2, 8)),
    ]
    calls += [(4, "000", datetime(2020, 2, 1)), (5, "000", datetime(2020, 2, 2))]
    extracts = {
        "alunos": rows(
            "alucpf_weon iunicodempresa", ("7", 1), ("07", 1), ("7", 2), ("000", 3)
        ),
        "chamadas": rows(
            "call_id contact_identifier started_at",
            *calls,
            queue_name="q",
            duration_s=3 * 3600,
        ),
    }
    staffing_df = run(consultant_staffing_plan, extracts, monthly_talk_hours=2)
    assert_rows(staffing_df, [(1, "2020-02", 3.0, 2), (2, "2020-02", 3.0, 2)])
    assert_rows(
        run(repeat_call_rate, extracts),
        [("q", "2020-01", 1, 1, 1, 1.0), ("q", "2020-02", 2, 0, 0, 0.0)],
    )


def test_match_controls_picks_nearest_in_either_direction_and_breaks_ties_by_lowest_id(
    spark,
):
    fees = [
        (1, "pilot", 0.2),
        (2, "pilot", 9.0),
        (3, "pilot", None),
        (7, "other", 0.1),
        (6, "other", 0.3),
    ]
    enrolments_df = make_df(
        spark, "alucod long, unidade_mkt string, ticket_medio double", fees
    )
    stratum_df = enrolments_df.withColumns(
        {name: lit("same") for name in ("espcod", "fase_curso", "bolsa_aluno")}
    )
    controls_df = match_controls(stratum_df, col("unidade_mkt") == "pilot").select(
        "alucod", "control_alucod", "ticket_gap"
    )
    assert_rows(controls_df, [(1, 6, 0.1), (2, 6, 8.7), (3, None, None)])


def test_ids_are_linked_transitively_but_not_through_placeholders(run):
    extracts = {
        "alunos": rows(
            "alucod alucpf_weon",
            (3, "1"),
            (2, "001"),
            (2, "2"),
            (8, "000"),
            (9, "000"),
            (None, "1"),
        ),
        "cadastradas": rows("codigoaluno cpf", (5, "0.0-2")),
    }
    linked = [(2, 2, 3, 2), (3, 2, 3, 2), (5, 2, 3, 2)]
    singletons = [(8, 8, 1, 0), (9, 9, 1, 0)]
    assert_rows(run(student_identity_clusters, extracts), linked + singletons)


def test_fuzzy_name_matches_require_same_campus_and_course(run):
    # The names are synthetic and deliberately misspelt.
    names = [
        ("A", "Ana Conceição", 1),
        ("B", " ANA CONCEICAO ", 1),
        ("C", "ANA CONCEIÇÃO", 1),
    ]
    names += [
        ("D", "ANA CONCEIÇÃO", 2),
        ("E", "ANNA CONSEISÂO", 1),
        ("A", "ANA CONCEICÃO", 1),
    ]
    pairs_df = run(
        candidate_name_duplicates,
        {"pres_201": rows("ra nome codempresa", *names, codigocurso=101)},
    )
    assert_rows(pairs_df, [("A", "B", 1), ("A", "C", 0), ("B", "C", 2)])


def test_coverage_counts_enrolments_with_no_match_in_any_source(run):
    extracts = billing((2, 7, 1, 1.0), (3, 6, 1, 1.0)) | {
        "alunos": rows(
            "alucod alucpf_weon",
            (1, "1"),
            (1, None),
            (2, ""),
            (3, ""),
            espcod=101,
            iunicodempresa=5,
        ),
        "chamadas": rows("contact_identifier", ("1",), ("",)),
        "engajamento": rows("alucod cod_curso", (1, "101"), (3, "0101")),
    }
    assert_rows(run(source_match_coverage, extracts), [(5, 3, 1, 0, 1, 1, 1)])


def test_only_unreleased_registrations_without_a_candidate_are_stale(run):
    registry = [
        ("listed", "1", 0),
        ("renumbered", "1", 0),
        ("gone", "", None),
        ("done", "3", 0),
        ("done", "3", 1),
    ]
    extracts = {
        "cadastradas": rows("ra cpf ativo", *registry),
        "ead_201": rows("ra cpf", ("listed", "1"), ("x", "")),
    }
    assert_rows(
        run(registry_stale_entries, extracts),
        [("renumbered", None, True), ("gone", None, False)],
    )
