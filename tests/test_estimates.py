"""Tests that compare sketches with exact counts and evaluate models on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from quadrangle.catalog import plain_sql
from quadrangle.plans.billing.amounts import approx_billing_quantiles
from quadrangle.plans.calls.forecast import call_volume_forecast
from quadrangle.plans.calls.sketches import (
    approx_distinct_callers,
    approx_heavy_callers,
)
from quadrangle.plans.enrolments.contact_rates import contact_rate_drivers
from quadrangle.plans.models.arrears_risk import arrears_risk_model
from quadrangle.plans.models.reenrolment import reenrolment_model
from tests.messy import generate_messy_extracts
from tests.support import (
    assert_rows,
    assert_same_table,
    sorted_rows,
    run_sql,
    write_extracts,
)


@pytest.fixture(scope="module")
def busy_desk(tmp_path_factory):
    """Write a high-cardinality calls extract and return the data directory and the valid calls.

    There are more distinct callers than a sketch can hold, and some are close to the reporting threshold.
    """
    rng = random.Random(6)
    callers = ["hot"] * 30_000 + [
        f"desk{n_calls}" for n_calls in range(330, 500, 10) for _ in range(n_calls)
    ]
    callers += [str(rng.randrange(70_000)) for _ in range(55_000)] + [
        None,
        "",
        " ",
    ] * 100
    calls = [
        {
            "contact_identifier": caller,
            "queue_name": rng.choices(["big", "ALL", None], [30, 2, 1])[0],
            "started_at": datetime(2020, rng.randint(1, 2), 1),
        }
        for caller in rng.sample(callers, len(callers))
    ]
    valid_calls = [
        tuple(call.values())
        for call in calls
        if call["contact_identifier"] and call["queue_name"]
    ]
    return write_extracts(tmp_path_factory.mktemp("desk"), chamadas=calls), valid_calls


def test_approx_distinct_callers_within_five_percent_at_every_grouping_level(
    spark, busy_desk
):
    data_dir, calls = busy_desk
    groups = defaultdict(list)
    for caller, queue, start in calls:
        month = f"{start:%Y-%m}"
        rollup_keys = [
            ("queue", queue, "ALL"),
            ("month", "ALL", month),
            ("all", "ALL", "ALL"),
        ]
        for key in [("queue_month", queue, month), *rollup_keys]:
            groups[key].append(caller)
    estimates = {
        row[:3]: row[3:]
        for row in sorted_rows(approx_distinct_callers(spark, data_dir))
    }
    assert estimates == {
        key: (len(rows), pytest.approx(len(set(rows)), rel=0.05))
        for key, rows in groups.items()
    }


def test_reports_heavy_hitters_and_excludes_infrequent_callers(spark, busy_desk):
    data_dir, calls = busy_desk
    totals = Counter(queue for _, queue, _ in calls)
    counts = Counter((queue, caller) for caller, queue, _ in calls)
    reported = {
        row[:2]: row[2:] for row in sorted_rows(approx_heavy_callers(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    } <= set(reported)
    for (queue, caller), (estimate, queue_rows) in reported.items():
        assert queue_rows == totals[queue]
        assert counts[queue, caller] >= 0.004 * queue_rows
        assert abs(estimate - counts[queue, caller]) <= 0.001 * queue_rows


def test_approx_quantiles_within_rank_error_bound(spark, tmp_path):
    rng = random.Random(7)
    amounts = sorted(
        [rng.lognormvariate(6, 1) for _ in range(30_000)] + [0.0] * 9000 + [-5.0] * 100
    )
    base_line = {"bolsa_prioridade": "FIES", "mes_venc": 7}
    lines = [
        base_line | {"valor_mens": amount}
        for amount in [*rng.sample(amounts, len(amounts)), None, float("nan")]
    ]
    lines += [
        base_line | {"valor_mens": 1.0, "caixa": "NÃO"},
        {"valor_mens": 1.0, "mes_venc": 7},
    ]
    [(_, _, n, *estimates)] = sorted_rows(
        approx_billing_quantiles(spark, write_extracts(tmp_path, sit_financeira=lines))
    )
    assert n == len(amounts)
    for p, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
        assert (
            bisect_left(amounts, estimate) <= (p + 0.005) * n
            and bisect_right(amounts, estimate) >= (p - 0.005) * n
        )


def test_ridge_fit_matches_augmented_least_squares_over_all_enrolments(
    spark, messy_dir
):
    columns = ["qtd_chamadas", "fase_curso", "bolsa_aluno", "sit_fin"]
    enrolments = sorted_rows(
        run_sql(plain_sql("enrolment_master"), messy_dir), *columns
    )
    terms = ["CALOURO", "FORMANDO", "FORMADO", "100%BOLSISTA", "FIES", "PEP"]
    terms += ["Inadimplente", "Parcialmente inadimplente"]
    design_matrix = np.array(
        [[1, *(term in row for term in terms)] for row in enrolments]
    )
    response = np.concatenate([np.log1p([row[0] for row in enrolments]), np.zeros(8)])
    coefficients = np.linalg.lstsq(np.vstack([design_matrix, np.eye(9)[1:]]), response)[
        0
    ]
    expected = zip(
        ["intercept", *terms], design_matrix.sum(axis=0).tolist(), coefficients.tolist()
    )
    assert_rows(contact_rate_drivers(spark, messy_dir), list(expected))


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    differences = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


@pytest.mark.parametrize(
    ("job", "name", "label"),
    [
        (reenrolment_model, "reenrolment", "rematriculado"),
        (arrears_risk_model, "arrears_risk", "is_behind"),
    ],
)
def test_model_beats_baseline_auc_on_test_split(
    spark, test_data, tmp_path, job, name, label
):
    job(spark, str(test_data / "sf0.1"), output_dir=str(tmp_path))
    scored = spark.read.parquet(f"{tmp_path}/{name}_scores").toArrow().to_pandas()
    assert scored["score"].between(0, 1).all()
    train, test = (scored[scored["split_name"] == split] for split in ("train", "test"))
    model_auc = roc_auc(test["score"], test[label])
    baseline_auc = roc_auc(
        test["baseline"].fillna(train["baseline"].mean()), test[label]
    )
    assert model_auc > baseline_auc
    assert abs(test["score"].mean() - test[label].mean()) < 0.05
    metrics = spark.read.parquet(f"{tmp_path}/{name}_quality").select("method", "auc")
    assert_rows(
        metrics, [("score", float(model_auc)), ("baseline", float(baseline_auc))]
    )


@pytest.mark.parametrize(
    ("job", "examples"),
    [
        (reenrolment_model, "reenrolment_examples"),
        (arrears_risk_model, "arrears_risk_examples"),
    ],
)
def test_every_example_is_labelled_split_and_scored(spark, messy_dir, job, examples):
    assert_same_table(
        job(spark, messy_dir).where("score >= 0").drop("score"),
        run_sql(plain_sql(examples), messy_dir),
    )


@pytest.mark.parametrize("job", [reenrolment_model, arrears_risk_model])
def test_held_out_labels_do_not_leak_into_scores(spark, messy_dir, tmp_path, job):
    extracts = generate_messy_extracts()
    for row in {
        id(row): row for row in extracts["engajamento"] + extracts["sit_financeira"]
    }.values():
        if row["alucod"] is not None and row["alucod"] % 5 == 0:
            if row.get("rematriculado") in (0, 1):
                row["rematriculado"] = 1 - row["rematriculado"]
            if row.get("mes_venc") == 7:
                row["tempo_pagamento"] = "Isento"
    original = job(spark, messy_dir).toArrow()
    relabelled = job(spark, write_extracts(tmp_path, **extracts)).toArrow()
    assert sorted_rows(original) != sorted_rows(relabelled)
    assert sorted_rows(original, "alucod", "espcod", "score") == sorted_rows(
        relabelled, "alucod", "espcod", "score"
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_same_weekday_mean_baseline(spark, test_data, tmp_path, scale):
    daily_counts_sql = "SELECT queue_name, started_at::DATE, count(DISTINCT call_id) FROM chamadas GROUP BY ALL"
    daily_counts = run_sql(daily_counts_sql, test_data / scale)
    counts = Counter({(queue, day): n for queue, day, n in sorted_rows(daily_counts)})
    lookback_days = [date(2020, 7, 4) - timedelta(days=days) for days in range(1, 29)]
    forecast = sorted_rows(
        call_volume_forecast(spark, str(test_data / scale), output_dir=str(tmp_path))
    )
    assert len(forecast) == 28 * len({queue for queue, _ in counts} - {None})

    total_calls = forecast_error = baseline_error = 0
    for queue, day, actual, predicted in forecast:
        assert actual == counts[queue, day] and predicted >= 0
        baseline = (
            sum(
                counts[queue, past_day]
                for past_day in lookback_days
                if past_day.weekday() == day.weekday()
            )
            / 4
        )
        total_calls += actual
        forecast_error += abs(predicted - actual)
        baseline_error += abs(baseline - actual)
    assert forecast_error < baseline_error
    assert_rows(
        spark.read.parquet(f"{tmp_path}/call_forecast_quality"),
        [(total_calls, forecast_error, baseline_error)],
    )


def test_calls_on_or_after_cutoff_do_not_leak_into_forecast(spark, messy_dir, tmp_path):
    calls = generate_messy_extracts()["chamadas"]
    calls = [
        call
        for call in calls
        if call["started_at"] and call["started_at"] < datetime(2020, 7, 20)
    ]
    full_data_forecast, pre_cutoff_forecast = (
        call_volume_forecast(spark, data_dir, cutoff=date(2020, 7, 20)).drop(
            "actual_calls"
        )
        for data_dir in (messy_dir, write_extracts(tmp_path, chamadas=calls))
    )
    assert_rows(full_data_forecast, sorted_rows(pre_cutoff_forecast))


def test_forecast_is_robust_to_single_day_spike(spark, tmp_path):
    days = [datetime(2020, 3, 1) + timedelta(days=n) for n in range(125)]
    starts = days * 20 + [datetime(2020, 3, 10)] * 2000 + [datetime(2010, 1, 1)]
    calls = [
        {"call_id": call_id, "queue_name": "portal", "started_at": start}
        for call_id, start in enumerate(starts)
    ]
    forecast = sorted_rows(
        call_volume_forecast(spark, write_extracts(tmp_path, chamadas=calls)),
        "forecast_calls",
    )
    assert all(15 < predicted < 30 for (predicted,) in forecast)


def test_learns_offer_type_categories_from_training_data(spark, tmp_path):
    enrolment = {"cod_curso": "101", "presencial_ead": "Presencial"}
    rows = [
        enrolment
        | {"alucod": n, "tipo_oferta": f"kind {n % 7}", "rematriculado": n % 7 % 2}
        for n in range(700)
    ]
    scored = reenrolment_model(spark, write_extracts(tmp_path, engajamento=rows))
    assert all(
        round(score) == label
        for score, label in sorted_rows(scored, "score", "rematriculado")
    )
