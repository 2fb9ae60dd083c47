"""Consultant portfolios for every campus, balanced by enrolment count or by call load."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from quadrangle.catalog import job
from quadrangle.functions.draws import assign_round_robin, seeded_hash
from quadrangle.operators.joins import lookup
from quadrangle.operators.sliced import SlicedWindow, sum_before, with_position
from quadrangle.plans.enrolments.master import enrolments_with_campus
from quadrangle.plans.study.inputs import CONSULTANTS, DUE_MONTH, SEED, SEMESTER
from quadrangle.plans.study.profiles import CAMPUS_KEY
from quadrangle.sources.reports import report_export
from quadrangle.sources.schemas import ENROLMENT_KEY

STRATUM_COLUMNS = ["fase_curso", "bolsa_aluno"]


def assign_stratified(enrolments: DataFrame, consultants: int, seed: int) -> DataFrame:
    """Assign each campus's enrolments to consultants round-robin, ordered by stratum and randomly within each.

    The rotation continues across strata, so enrolment counts differ by at most one per stratum and per campus.
    """
    hashed = enrolments.select(
        *ENROLMENT_KEY,
        *CAMPUS_KEY,
        *STRATUM_COLUMNS,
        seeded_hash(ENROLMENT_KEY, seed).alias("lot"),
    )
    consultant = assign_round_robin(
        seeded_hash(CAMPUS_KEY, seed) + col("position"), consultants
    )
    numbered = with_position(
        hashed, CAMPUS_KEY, [*STRATUM_COLUMNS, "lot", *ENROLMENT_KEY]
    )
    return numbered.select(
        *ENROLMENT_KEY, *CAMPUS_KEY, *STRATUM_COLUMNS, consultant.alias("consultor")
    )


def _find_best_swap(
    call_counts: np.ndarray, heavier: np.ndarray, lighter: np.ndarray
) -> tuple[int, int, int] | None:
    """Return the heavier portfolio's outgoing bin, incoming bin and number of swaps, or None if no swap helps."""
    load_gap = call_counts @ (heavier - lighter)
    out_bins = np.flatnonzero(heavier)
    in_bins = np.flatnonzero(lighter)
    if load_gap < 2 or not len(in_bins):
        return None
    # The ideal swap transfers half the gap, so for each outgoing bin only the two bins around that target are tried.
    upper_idx = np.searchsorted(
        call_counts[in_bins], call_counts[out_bins] - load_gap / 2
    )
    out_bins = np.tile(out_bins, 2)
    in_bins = in_bins[
        np.concatenate([upper_idx - 1, upper_idx]).clip(0, len(in_bins) - 1)
    ]
    deltas = call_counts[out_bins] - call_counts[in_bins]
    best = np.abs(load_gap - 2 * deltas).argmin()
    if not 0 < deltas[best] < load_gap:
        return None
    out_bin, in_bin = out_bins[best], in_bins[best]
    return (
        out_bin,
        in_bin,
        min(heavier[out_bin], lighter[in_bin], max(1, load_gap // (2 * deltas[best]))),
    )


def balance_quotas(
    call_counts: np.ndarray, enrolment_counts: np.ndarray, consultants: int
) -> np.ndarray:
    """Return a consultant-by-bin matrix of enrolment quotas for a histogram of call counts in ascending order.

    Starts from a round-robin allocation and swaps enrolments while that narrows the gap between two loads. Every
    swap reduces the sum of squared loads, which guarantees termination.
    """
    cumulative_quotas = (
        np.concatenate([[0], enrolment_counts.cumsum()])
        + np.arange(consultants)[::-1, None]
    ) // consultants
    quotas = np.diff(cumulative_quotas)
    improved = True
    while improved:
        improved = False
        for heavier, lighter in permutations(quotas, 2):
            if swap := _find_best_swap(call_counts, heavier, lighter):
                out_bin, in_bin, count = swap
                heavier[[out_bin, in_bin]] += [-count, count]
                lighter[[out_bin, in_bin]] += [count, -count]
                improved = True
    return quotas


def balance_loads(enrolments: DataFrame, consultants: int) -> DataFrame:
    """Assign consultants so that enrolment counts are balanced and no pairwise swap improves call load balance.

    Enrolments with the same call count are interchangeable, so the search runs on each campus's histogram of call
    counts. Having d distinct counts requires at least d(d-1)/2 calls, which keeps that histogram small.
    """
    if consultants < 1:
        raise ValueError(f"there must be at least one consultant, not {consultants}")
    bin_key = [*CAMPUS_KEY, "qtd_chamadas"]

    def compute_campus_quotas(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("qtd_chamadas")
        quotas = balance_quotas(
            histogram["qtd_chamadas"].to_numpy(),
            histogram["count"].to_numpy(),
            consultants,
        )
        return histogram[bin_key].assign(quota_ends=quotas.cumsum(axis=0).T.tolist())

    window = SlicedWindow(bin_key, ENROLMENT_KEY)
    sliced = window.cut(enrolments.select(*ENROLMENT_KEY, *bin_key))
    quota_schema = "unidade_mkt string, qtd_chamadas bigint, quota_ends array<bigint>"
    campus_quotas = (
        sliced.groupBy(*bin_key)
        .count()
        .groupBy(*CAMPUS_KEY)
        .applyInPandas(compute_campus_quotas, quota_schema)
    )
    quotas_filled = size(F.filter("quota_ends", lambda end: end <= col("position")))
    numbered = window.scan(sliced, position=sum_before(lit(1)))
    return lookup(numbered, campus_quotas, bin_key).select(
        *ENROLMENT_KEY, *bin_key, (quotas_filled + 1).alias("consultor")
    )


@job
def balanced_portfolio_split(
    spark: SparkSession,
    data_dir: str,
    *,
    consultants: int = CONSULTANTS,
    seed: int = SEED,
    due_month: int = DUE_MONTH,
    semester: str = SEMESTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Randomly split every campus into equal-sized portfolios, stratified by course phase and funding class."""
    assigned = assign_stratified(
        enrolments_with_campus(spark, data_dir, due_month, semester), consultants, seed
    )
    return report_export(assigned, output_dir, "balanced_portfolios")


@job
def portfolio_load_balancing(
    spark: SparkSession,
    data_dir: str,
    *,
    consultants: int = CONSULTANTS,
    due_month: int = DUE_MONTH,
    semester: str = SEMESTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Split every campus into equal-sized portfolios, balancing call loads until no pairwise swap improves them."""
    assigned = balance_loads(
        enrolments_with_campus(spark, data_dir, due_month, semester), consultants
    )
    return report_export(assigned, output_dir, "load_balanced_portfolios")
