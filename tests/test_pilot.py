"""Test sampling, weighting, portfolio balancing and campus clustering against invariants or Python references."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from quadrangle.catalog import plain_sql
from quadrangle.functions.measures import SHARES
from quadrangle.plans.pilot.balancing import (
    balance_loads,
    balance_quotas,
    balanced_portfolio_split,
    portfolio_load_balancing,
    assign_stratified,
)
from quadrangle.plans.pilot.campus_types import campus_type_clusters
from quadrangle.plans.pilot.effect import pilot_effect_estimate
from quadrangle.plans.pilot.sampling import campus_survey_sample
from quadrangle.plans.pilot.selection import pilot_control_comparison
from quadrangle.plans.pilot.weighting import campus_raking_weights
from tests.support import (
    assert_good_clusters,
    assert_rows,
    sorted_rows,
    run_sql,
    make_df,
    write_extracts,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def enrolments(spark):
    """Return enrolments for a large campus with a call-count outlier, a few small ones, and a single-student one."""
    rng = random.Random(4)
    campuses = ["large"] * 5 + ["a", "b", "c"]
    rows = [
        (
            n,
            101,
            rng.choice(campuses),
            rng.choice("PQR"),
            rng.choice("XY"),
            int(rng.expovariate(0.1)),
        )
        for n in range(400)
    ]
    rows += [
        (400, 101, "large", "P", "X", 900),
        (401, 101, "single", "P", "X", 5),
        (402, 101, "a", "S", "X", 10**6),
    ]
    schema = "alucod long, espcod long, unidade_mkt string, fase_curso string, bolsa_aluno string, qtd_chamadas long"
    return make_df(spark, schema, rows)


def assert_even(assignments, n_consultants, *group_cols):
    counts = defaultdict(Counter)
    for *key, consultant in sorted_rows(assignments, *group_cols, "consultor"):
        assert 1 <= consultant <= n_consultants
        counts[tuple(key)][consultant] += 1
    for group_counts in counts.values():
        sizes = [group_counts[consultant + 1] for consultant in range(n_consultants)]
        assert max(sizes) - min(sizes) <= 1


def assert_no_swap_helps(portfolios):
    for heavier, lighter in permutations(portfolios, 2):
        assert not any(
            0 < x - y < sum(heavier) - sum(lighter)
            for x in set(heavier)
            for y in set(lighter)
        )


@pytest.mark.parametrize("consultants", [3, 4])
def test_stratified_assignment_is_balanced_per_campus_and_stratum(
    enrolments, consultants
):
    assignments = assign_stratified(enrolments, consultants, seed=1).toArrow()
    assert sorted_rows(assignments, "alucod") == sorted_rows(enrolments, "alucod")
    assert_even(assignments, consultants, "unidade_mkt")
    assert_even(assignments, consultants, "unidade_mkt", "fase_curso", "bolsa_aluno")


def test_stratified_assignment_depends_on_seed_not_partitioning(enrolments):
    baseline = sorted_rows(assign_stratified(enrolments, 3, seed=1))
    assert baseline == sorted_rows(
        assign_stratified(enrolments.repartition(5), 3, seed=1)
    )
    assert baseline != sorted_rows(assign_stratified(enrolments, 3, seed=2))


def test_balanced_loads_cannot_be_improved_by_a_swap(enrolments):
    assignments = balance_loads(enrolments, 3).toArrow()
    assert sorted_rows(assignments) == sorted_rows(
        balance_loads(enrolments.repartition(5), 3)
    )
    assert_even(assignments, 3, "unidade_mkt")
    portfolios_by_campus = defaultdict(lambda: defaultdict(list))
    for campus, consultant, n_calls in sorted_rows(
        assignments, "unidade_mkt", "consultor", "qtd_chamadas"
    ):
        portfolios_by_campus[campus][consultant].append(n_calls)
    for portfolios in portfolios_by_campus.values():
        assert_no_swap_helps(portfolios.values())


def test_quotas_are_balanced_for_random_histograms():
    rng = np.random.default_rng(0)
    for _ in range(300):
        call_counts = np.unique(
            rng.geometric(rng.uniform(0.005, 0.5), rng.integers(1, 15)) - 1
        )
        frequencies = rng.geometric(0.3, len(call_counts))
        quotas = balance_quotas(call_counts, frequencies, int(rng.integers(1, 6)))
        assert (
            quotas.min() >= 0
            and (quotas.sum(axis=0) == frequencies).all()
            and np.ptp(quotas.sum(axis=1)) <= 1
        )
        assert_no_swap_helps(
            [np.repeat(call_counts, quota).tolist() for quota in quotas]
        )


@pytest.mark.parametrize("job", [balanced_portfolio_split, portfolio_load_balancing])
def test_every_enrolment_with_a_campus_is_assigned_a_consultant(spark, messy_dir, job):
    assignments = job(spark, messy_dir).toArrow()
    passthrough_cols = assignments.column_names[:-1]
    master = run_sql(
        f"FROM ({plain_sql('enrolment_master')}) WHERE unidade_mkt IS NOT NULL",
        messy_dir,
    )
    assert sorted_rows(assignments, *passthrough_cols) == sorted_rows(
        master, *passthrough_cols
    )
    assert_even(assignments, 3, "unidade_mkt")


def test_sampling_probability_is_independent_of_id_and_course_count(spark, tmp_path):
    enrolments = [
        {"iunicodempresa": campus, "alucod": student, "espcod": course}
        for campus in range(600)
        for student in range(4)
        for course in range(5 if student == 0 else 1)
    ]
    campuses = [{"iunicodempresa": campus, "amostra_nps": 1} for campus in range(600)]
    sample_df = campus_survey_sample(
        spark, write_extracts(tmp_path, alunos=enrolments, unidades=campuses)
    )
    sample_counts = Counter(sorted_rows(sample_df, "alucod"))
    assert len(sample_counts) == 4 and all(
        abs(count - 150) < 40 for count in sample_counts.values()
    )


def test_raking_weights_match_row_level_reference(spark, messy_dir):
    columns = ["unidade_mkt", "fase_curso", "bolsa_aluno", "sit_fin"]
    master = sorted_rows(run_sql(plain_sql("enrolment_master"), messy_dir), *columns)
    rows = [
        (*row[:3], row[3] or "Sem cobrança") for row in master if row[0] is not None
    ]
    campus_sizes, weights = Counter(row[0] for row in rows), [1.0] * len(rows)
    for dim in [1, 2, 3] * 20:
        marginal_counts, weight_sums = Counter(row[dim] for row in rows), Counter()
        for row, weight in zip(rows, weights):
            weight_sums[row[0], row[dim]] += weight
        weights = [
            weight
            * campus_sizes[row[0]]
            * marginal_counts[row[dim]]
            / len(rows)
            / weight_sums[row[0], row[dim]]
            for row, weight in zip(rows, weights)
        ]
    expected = [
        (*row, rows.count(row), weight)
        for row, weight in dict(zip(rows, weights)).items()
    ]
    assert_rows(campus_raking_weights(spark, messy_dir), expected)


def test_campus_type_clusters_are_valid_and_centroids_are_saved(
    spark, test_data, tmp_path
):
    data_dir = str(test_data / "sf0.001")
    profiles = sorted_rows(
        run_sql(plain_sql("campus_profile"), data_dir),
        "unidade_mkt",
        "qtd_alunos",
        *SHARES,
    )
    points = {name: shares for name, size, *shares in profiles if size > 0}
    assignments = sorted_rows(
        campus_type_clusters(spark, data_dir, output_dir=str(tmp_path))
    )
    assert_good_clusters(points, assignments, 4)
    centroids = {
        row[0]: row[2:]
        for row in sorted_rows(spark.read.parquet(f"{tmp_path}/campus_types"))
    }
    for name, campus_type, distance in assignments:
        assert math.dist(points[name], centroids[campus_type]) == pytest.approx(
            distance
        )


@pytest.mark.parametrize("compare", [pilot_control_comparison, pilot_effect_estimate])
def test_control_measures_are_joined_without_broadcast(
    spark, messy_dir, configure, broadcast_joins, compare
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert [
        join
        for join in broadcast_joins(compare(spark, messy_dir))
        if "control_alucod" in join
    ] == []
