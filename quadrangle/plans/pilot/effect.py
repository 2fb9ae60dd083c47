"""Difference-in-differences estimate of the pilot's effect, using matched controls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    month,
    sqrt,
    when,
    zeroifnull,
)

from quadrangle.catalog import job
from quadrangle.functions.text import CPF_DIGITS, key_from_string
from quadrangle.operators.joins import lookup
from quadrangle.operators.rows import literal_table
from quadrangle.plans.billing.arrears import select_instalments
from quadrangle.plans.enrolments.master import enrolments_with_campus
from quadrangle.plans.pilot.selection import (
    CONTROL_KEY,
    match_controls,
    join_pair_values,
)
from quadrangle.plans.study.inputs import PILOT_CAMPUSES, SEMESTER
from quadrangle.plans.study.portfolios import in_pilot
from quadrangle.plans.study.summaries import clean_engagement
from quadrangle.session import materialize
from quadrangle.sources.extracts import read_extracts
from quadrangle.sources.schemas import ENROLMENT_KEY

OUTCOMES = ("calls", "arrears", "reenrolment")
PERIODS = ("before", "after")
MEAN_COLUMNS = [
    f"{group}_{period}" for group in ("pilot", "control") for period in PERIODS
]


def _compute_outcomes(
    enrolments: DataFrame,
    calls: DataFrame,
    billing: DataFrame,
    engagement: DataFrame,
    year: int,
    period_months: list[range],
) -> DataFrame:
    """Return ``before`` and ``after`` outcome arrays for each enrolment. Unknown outcomes are null."""

    def alias_by_period(measure: str, exprs: list[Column]) -> list[Column]:
        return [
            expr.alias(f"{measure}_{period}") for expr, period in zip(exprs, PERIODS)
        ]

    call_date = col("started_at").cast("date")
    cpf = col("alucpf_weon")
    has_nonzero_cpf = cpf != "0" * CPF_DIGITS
    year_calls = calls.withColumnRenamed("contact_identifier", "alucpf_weon").filter(
        has_nonzero_cpf & (F.year(call_date) == year)
    )
    year_calls = (
        year_calls.select("call_id", "alucpf_weon", month(call_date).alias("month"))
        .distinct()
        .groupBy("alucpf_weon")
    )
    call_rates = year_calls.agg(
        *alias_by_period(
            "calls",
            [
                count_if(col("month").isin(*months)) / len(months)
                for months in period_months
            ],
        )
    )
    unpaid_shares = [
        avg(when(col("mes_venc").isin(*months), col("unpaid")))
        for months in period_months
    ]
    arrears = (
        select_instalments(billing)
        .groupBy(*ENROLMENT_KEY)
        .agg(*alias_by_period("arrears", unpaid_shares))
    )
    labelled = clean_engagement(engagement).filter(col("rematriculado").isin(0, 1))
    reenrolment = labelled.select(
        "alucod", key_from_string(col("espcod")).alias("espcod"), "rematriculado"
    )

    joined = lookup(
        enrolments.join(arrears, ENROLMENT_KEY, "left").join(
            reenrolment, ENROLMENT_KEY, "left"
        ),
        call_rates,
        ["alucpf_weon"],
    )
    outcome_arrays = (
        array(
            when(has_nonzero_cpf, zeroifnull(f"calls_{period}")),
            f"arrears_{period}",
            reenrolled,
        ).alias(period)
        for period, reenrolled in zip(PERIODS, (lit(0), col("rematriculado")))
    )
    return joined.select(*ENROLMENT_KEY, *outcome_arrays)


def difference_in_differences(
    pairs: DataFrame, cluster_cols: Sequence[str]
) -> DataFrame:
    """Compute the group means, effect and standard error (clustered by ``cluster_cols``) per ``outcome_name``."""
    pair_effect = F.expr(
        "(pilot_after - pilot_before) - (control_after - control_before)"
    )
    sums = [
        count("*").alias("n"),
        F.sum(pair_effect).alias("gain"),
        *(F.sum(name).alias(name) for name in MEAN_COLUMNS),
    ]
    clusters = materialize(
        pairs.dropna(subset=MEAN_COLUMNS)
        .groupBy("outcome_name", *cluster_cols)
        .agg(*sums)
    )
    effects = clusters.groupBy("outcome_name").agg(
        (F.sum("gain") / F.sum("n")).alias("effect")
    )
    return (
        clusters.join(broadcast(effects), "outcome_name")
        .groupBy("outcome_name")
        .agg(
            F.sum("n").alias("n_pairs"),
            *((F.sum(name) / F.sum("n")).alias(name) for name in MEAN_COLUMNS),
            first("effect").alias("effect"),
            (
                sqrt(F.sum((col("gain") - col("n") * col("effect")) ** 2)) / F.sum("n")
            ).alias("std_error"),
        )
    )


@job
def pilot_effect_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    pilot_campuses: Sequence[str] = PILOT_CAMPUSES,
    year: int = 2020,
    first_month: int = 1,
    pilot_month: int = 5,
    last_month: int = 7,
    semester: str = SEMESTER,
) -> DataFrame:
    """Estimate the pilot's effect on monthly calls, the unpaid share of instalments and re-enrolment.

    Compares the months from ``pilot_month`` onward with earlier months, matching controls on the last pre-pilot month.
    A control may be matched to many students, so standard errors are clustered by control.
    """
    if not first_month < pilot_month <= last_month:
        raise ValueError(
            "the pilot must begin after the first month and no later than the last"
        )
    enrolments = materialize(
        enrolments_with_campus(spark, data_dir, pilot_month - 1, semester)
    )
    sources = read_extracts(
        spark, data_dir, ["chamadas", "sit_financeira", "engajamento"]
    )
    period_months = [
        range(first_month, pilot_month),
        range(pilot_month, last_month + 1),
    ]
    outcomes = materialize(_compute_outcomes(enrolments, *sources, year, period_months))

    pairs = join_pair_values(
        match_controls(enrolments, in_pilot(pilot_campuses)),
        outcomes,
        MEAN_COLUMNS[:2],
        MEAN_COLUMNS[2:],
    )
    by_outcome = inline(
        arrays_zip(lit(list(OUTCOMES)).alias("outcome_name"), *MEAN_COLUMNS)
    )
    estimates = difference_in_differences(
        pairs.select(*CONTROL_KEY, by_outcome), CONTROL_KEY
    )
    outcome_names = literal_table(spark, zip(OUTCOMES), "outcome_name string")
    return outcome_names.join(estimates, "outcome_name", "left").fillna({"n_pairs": 0})
