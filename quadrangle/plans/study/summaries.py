"""Aggregate and clean each study source to the grain at which it joins to enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    shiftright,
    try_divide,
)

from quadrangle.catalog import job
from quadrangle.functions.billing import financial_status, instalment_columns
from quadrangle.functions.numeric import (
    round_for_comparison,
    fill_missing,
    float_ratio,
    nan_to_null,
    sum_or_zero,
)
from quadrangle.functions.students import scholarship_class
from quadrangle.functions.text import is_filled
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.ranking import (
    average_rank,
    keep_singleton_keys,
    keep_untied_top,
)
from quadrangle.operators.rows import all_not_null
from quadrangle.plans.study.inputs import DUE_MONTH
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.schemas import ENROLMENT_KEY

ON_CAMPUS = "Presencial"
ENGAGEMENT_SCORES = ("engajamento_ac", "engajamento_academico")
SCHOLARSHIP_KEY = ["semestre_bolsa", *ENROLMENT_KEY]
FUNDING_KEY = [*ENROLMENT_KEY, "bolsa_prioridade"]
FUNDING_TOTALS = (
    "ticket_semestral",
    "mens_adimplente",
    "mens_inadimplente",
    "mens_total",
)


def filter_identified_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that have a contact identifier, regardless of its format."""
    return calls.filter(is_filled(col("contact_identifier")))


def count_calls(calls: DataFrame) -> DataFrame:
    """Count call log rows (``qtd_chamadas``) per raw contact identifier."""
    return (
        filter_identified_calls(calls)
        .groupBy("contact_identifier")
        .agg(count("*").alias("qtd_chamadas"))
    )


def summarise_grants(grants: DataFrame) -> DataFrame:
    """Compute the mean monthly percentage of the fee covered by grants. Grants in the same month are summed.

    A distinct count of the months would shuffle nearly every row. They are encoded in 64-bit bitmaps instead,
    which allows partial aggregation before the shuffle; valid month numbers all fall into the same bitmap.
    """
    month_bitmaps = (
        grants.filter(all_not_null(SCHOLARSHIP_KEY))
        .groupBy(*SCHOLARSHIP_KEY, shiftright("menmes", 6))
        .agg(
            F.sum(nan_to_null(col("cmepercentual"))).alias("percent"),
            bit_or(expr("shiftleft(1L, menmes & 63)")).alias("months"),
        )
    )
    mean_percent = float_ratio(sum_or_zero("percent"), sum_or_zero(bit_count("months")))
    # Partitioning by the enrolment key alone lets downstream joins reuse this shuffle.
    scholarships = (
        month_bitmaps.repartition(*ENROLMENT_KEY)
        .groupBy(*SCHOLARSHIP_KEY)
        .agg(mean_percent.alias("percentual_bolsa"))
    )
    return scholarships.withColumn(
        "sit_bolsa", scholarship_class(col("percentual_bolsa"))
    )


def funding_totals(billing: DataFrame, due_month: int) -> DataFrame:
    """Sum a due month's billed amounts and instalment counts per enrolment and funding type (additive across loads)."""
    return grouped_measures(
        billing.filter(col("mes_venc") == due_month).withColumns(instalment_columns()),
        FUNDING_KEY,
        ticket_semestral=F.sum("billed_amount"),
        mens_adimplente=F.sum("paid"),
        mens_inadimplente=F.sum("unpaid"),
        mens_total=F.sum("valid"),
    )


def add_funding_metrics(totals: DataFrame) -> DataFrame:
    """Add the mean fee (``ticket_medio``) and the payment status (``sit_fin``) to funding totals."""
    return totals.select(
        *FUNDING_KEY,
        "ticket_semestral",
        fill_missing(try_divide("ticket_semestral", "mens_total")).alias(
            "ticket_medio"
        ),
        "mens_adimplente",
        "mens_inadimplente",
        "mens_total",
        financial_status(col("mens_adimplente"), col("mens_total")).alias("sit_fin"),
    )


def summarise_billing(billing: DataFrame, due_month: int) -> DataFrame:
    """Compute fees, instalment counts and payment status per enrolment and funding type for one due month."""
    return add_funding_metrics(funding_totals(billing, due_month))


def select_primary_funding(funding_summary: DataFrame) -> DataFrame:
    """Select the funding type with the highest mean fee per enrolment, dropping enrolments with a tie for highest."""
    return keep_untied_top(
        funding_summary, ENROLMENT_KEY, round_for_comparison(col("ticket_medio"))
    )


def filter_on_campus(engagement: DataFrame) -> DataFrame:
    """Filter engagement to on-campus enrolments and rename the course id to ``espcod`` without casting it."""
    return (
        engagement.filter(col("presencial_ead") == ON_CAMPUS)
        .drop("presencial_ead")
        .withColumnRenamed("cod_curso", "espcod")
        .withColumns({score: nan_to_null(col(score)) for score in ENGAGEMENT_SCORES})
    )


def clean_engagement(engagement: DataFrame) -> DataFrame:
    """Keep on-campus enrolments with exactly one engagement row. Rows with a duplicate key are all unreliable."""
    return keep_singleton_keys(filter_on_campus(engagement), ENROLMENT_KEY)


@job
def calls_per_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per contact identifier, excluding unidentified calls."""
    return count_calls(read_extract(spark, data_dir, "chamadas"))


@job
def scholarship_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scholarship percentage per enrolment and semester, and flag full scholarships."""
    return summarise_grants(read_extract(spark, data_dir, "convenio"))


@job
def billing_summary(
    spark: SparkSession, data_dir: str, *, due_month: int = DUE_MONTH
) -> DataFrame:
    """Aggregate one month's billing per enrolment and funding type, and rank by mean fee within each enrolment."""
    funding_summary = summarise_billing(
        read_extract(spark, data_dir, "sit_financeira"), due_month
    )
    return average_rank(
        funding_summary,
        ENROLMENT_KEY,
        round_for_comparison(col("ticket_medio")),
        "funding_rank",
        small_groups=True,
    )


@job
def leading_funding(
    spark: SparkSession, data_dir: str, *, due_month: int = DUE_MONTH
) -> DataFrame:
    """Return the primary funding type (highest mean fee) used to classify each enrolment."""
    return select_primary_funding(
        summarise_billing(read_extract(spark, data_dir, "sit_financeira"), due_month)
    )


@job
def engagement_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement data of on-campus enrolments that have exactly one row."""
    return clean_engagement(read_extract(spark, data_dir, "engajamento"))
