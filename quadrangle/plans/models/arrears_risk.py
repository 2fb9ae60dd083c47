"""Predict the probability that an enrolment falls into arrears in a given month from its payment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from quadrangle.catalog import job
from quadrangle.functions.numeric import fill_missing, flag
from quadrangle.plans.billing.arrears import select_instalments
from quadrangle.plans.models.scoring import fit_and_score, split_by_student
from quadrangle.plans.study.inputs import DUE_MONTH
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.schemas import ENROLMENT_KEY

LABEL = "is_behind"
# The shares of prior billing lines that are waived or still open add signal beyond the paid/unpaid flag.
PAYMENT_TIMING_FEATURES = {"waived_share": "Isento", "open_share": "Em aberto"}


def build_payment_histories(billing: DataFrame, due_month: int) -> DataFrame:
    """Return one row per enrolment billed in ``due_month``, with its arrears label and prior payment history."""
    month = col("mes_venc")
    timing = col("tempo_pagamento")

    def compute_prior_share(line_flag: Column) -> Column:
        return fill_missing(avg(when(month < due_month, line_flag)))

    return (
        select_instalments(billing)
        .filter(month.between(1, due_month))
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.max(when(month == due_month, col("unpaid"))).alias(LABEL),
            compute_prior_share(col("unpaid")).alias("baseline"),
            *(
                compute_prior_share(flag(timing == value)).alias(name)
                for name, value in PAYMENT_TIMING_FEATURES.items()
            ),
            *(
                avg(when(month == prior_month, col("unpaid"))).alias(
                    f"unpaid_{prior_month}"
                )
                for prior_month in range(1, due_month)
            ),
        )
        .filter(col(LABEL).isNotNull())
    )


def history_features(due_month: int) -> list[Column]:
    """Build features from unpaid shares (overall, monthly, latest billed), payment timing and unbilled months."""
    monthly_shares = [
        col(f"unpaid_{prior_month}") for prior_month in range(1, due_month)
    ]
    latest_share = coalesce(*reversed(monthly_shares), lit(0.0))
    features = [
        col("baseline"),
        *map(col, PAYMENT_TIMING_FEATURES),
        latest_share,
        flag(latest_share > 0),
    ]
    for share in monthly_shares:
        features += [fill_missing(share), flag(share.isNull())]
    return features


@job
def arrears_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each enrolment's probability of non-payment in ``due_month``, using features from prior months only."""
    histories = build_payment_histories(
        read_extract(spark, data_dir, "sit_financeira"), due_month
    )
    examples = histories.withColumn("split_name", split_by_student())
    scored = fit_and_score(
        examples, "arrears_risk", LABEL, history_features(due_month), output_dir
    )
    return scored.select(*ENROLMENT_KEY, "split_name", LABEL, "score")
