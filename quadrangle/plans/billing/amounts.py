"""Summary statistics and distributions of billed amounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, percentile_approx

from quadrangle.catalog import job
from quadrangle.functions.billing import valid_instalment
from quadrangle.functions.numeric import round_for_comparison, nan_to_null, sum_or_zero
from quadrangle.operators.grouping import (
    Quantile,
    add_cumulative_counts,
    grouped_measures,
    histogram,
    quantile,
)
from quadrangle.operators.joins import lookup
from quadrangle.operators.ranking import average_rank
from quadrangle.plans.billing.arrears import select_instalments
from quadrangle.plans.study.inputs import DUE_MONTH
from quadrangle.plans.study.summaries import FUNDING_KEY, summarise_billing
from quadrangle.session import materialize
from quadrangle.sources.extracts import read_extract

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _read_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "sit_financeira").withColumn(
        "valor_mens", nan_to_null(col("valor_mens"))
    )


def amount_measures() -> dict[str, Column | Quantile]:
    """Return the default measures: line and student counts, and the total, mean and exact median amount."""
    return {
        "n_lines": count("*"),
        "n_students": count_distinct("alucod"),
        "total_amount": sum_or_zero("valor_mens"),
        "mean_amount": avg("valor_mens"),
        "median_amount": Quantile("valor_mens", 0.5),
    }


@job
def course_billing_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = ("espcod", "mes_venc"),
    measures: Mapping[str, Column | Quantile] | None = None,
) -> DataFrame:
    """Aggregate billing lines with the given measures and grouping keys; by default, per course and month."""
    return grouped_measures(
        _read_billing_lines(spark, data_dir), keys, **(measures or amount_measures())
    )


@job
def approx_billing_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles and the 99th percentile of valid amounts per funding type and month, in one pass.

    Each estimate is an actual amount whose rank error is at most ``rank_error`` times the number of lines.
    """
    amounts = _read_billing_lines(spark, data_dir).filter(
        (valid_instalment(col("caixa"), col("base")) == 1)
        & col("valor_mens").isNotNull()
    )
    estimates = percentile_approx(
        "valor_mens", list(QUANTILES.values()), round(1 / rank_error)
    )
    groups = grouped_measures(
        amounts,
        ["bolsa_prioridade", "mes_venc"],
        n_lines=count("*"),
        estimates=estimates,
    )
    return groups.withColumns(
        {name: col("estimates")[i] for i, name in enumerate(QUANTILES)}
    ).drop("estimates")


@job
def course_fee_ranking(
    spark: SparkSession, data_dir: str, *, due_month: int = DUE_MONTH
) -> DataFrame:
    """Rank mean fees within each course, highest first, to show who pays most and least for the same course.

    Ties get their average rank, so a fee that half the course pays ranks in the middle of that half.
    """
    fees = summarise_billing(read_extract(spark, data_dir, "sit_financeira"), due_month)
    fees = materialize(fees.select(*FUNDING_KEY, "ticket_medio"))
    return average_rank(
        fees, ["espcod"], round_for_comparison(col("ticket_medio")), "fee_rank"
    )


@job
def billing_amount_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 20
) -> DataFrame:
    """List valid lines far above the median for their course and billing type, e.g. from a missing decimal point.

    A single outlier can determine an enrolment's primary funding type and inflate a small campus's mean fee.
    """
    group_keys = ["espcod", "base"]
    lines = select_instalments(read_extract(spark, data_dir, "sit_financeira")).filter(
        col("billed_amount") > 0
    )
    cumulative_counts = add_cumulative_counts(
        histogram(lines, group_keys, col("billed_amount")), group_keys
    )
    medians = grouped_measures(
        cumulative_counts, group_keys, usual_amount=quantile(0.5)
    )
    # Materialize the medians so Spark knows their size and, if small, broadcasts them instead of shuffling the lines.
    with_median = lookup(lines, materialize(medians), group_keys, "inner")
    outliers = with_median.filter(col("billed_amount") >= factor * col("usual_amount"))
    return outliers.select(
        "alucod", *group_keys, "mes_venc", "valor_mens", "usual_amount"
    )
