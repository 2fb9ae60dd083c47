"""Data loss audits for the campus study: rows dropped by cleaning rules, and unmatched enrolments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from quadrangle.catalog import job
from quadrangle.functions.numeric import round_for_comparison, sum_or_zero
from quadrangle.functions.text import is_filled, key_from_string, not_blank
from quadrangle.operators.joins import flag_matched, lookup
from quadrangle.operators.rows import all_not_null, union_all
from quadrangle.plans.study.inputs import DUE_MONTH, StudyInputs
from quadrangle.plans.study.summaries import (
    FUNDING_KEY,
    SCHOLARSHIP_KEY,
    filter_identified_calls,
    filter_on_campus,
    summarise_billing,
    summarise_grants,
)
from quadrangle.sources.schemas import ENROLMENT_KEY


def _count_dropped_rows(
    rule_name: str, df: DataFrame, is_valid: Column, weight: Column | None = None
) -> DataFrame:
    weight = lit(1) if weight is None else weight
    return df.select(
        lit(rule_name).alias("rule_name"),
        sum_or_zero(weight).alias("n_checked"),
        sum_or_zero(when(~is_valid, weight)).alias("n_dropped"),
    )


def _check_funding_ties(billing: DataFrame, due_month: int) -> DataFrame:
    """Flag, per enrolment, whether exactly one funding type has the highest fee (``is_sole``)."""
    fee = round_for_comparison(col("ticket_medio"))
    funding_col = "bolsa_prioridade"
    is_unique = (
        F.min(struct(-fee, funding_col))[funding_col]
        == F.max(struct(fee, funding_col))[funding_col]
    )
    return (
        summarise_billing(billing, due_month)
        .groupBy(*ENROLMENT_KEY)
        .agg(is_unique.alias("is_sole"))
    )


@job
def consolidation_loss_audit(
    spark: SparkSession, data_dir: str, *, due_month: int = DUE_MONTH
) -> DataFrame:
    """Report how many rows each of the study's seven cleaning rules checks, and how many it silently drops."""
    inputs = StudyInputs.read(spark, data_dir)
    has_cpf = not_blank(col("alucpf_weon"))
    # Only these two of the five consolidation joins can change the row count.
    students = lookup(
        inputs.enrolments.filter(has_cpf),
        summarise_grants(inputs.grants),
        ENROLMENT_KEY,
    )
    students = lookup(students, inputs.campuses, ["iunicodempresa"], null_safe=True)
    engagement_counts = (
        filter_on_campus(inputs.engagement).groupBy(*ENROLMENT_KEY).count()
    )
    n_rows = col("count")
    drop_counts = [
        _count_dropped_rows(
            "call_without_contact", inputs.calls, is_filled(col("contact_identifier"))
        ),
        _count_dropped_rows("enrolment_blank_cpf", inputs.enrolments, has_cpf),
        _count_dropped_rows(
            "grant_null_key", inputs.grants, all_not_null(SCHOLARSHIP_KEY)
        ),
        _count_dropped_rows(
            "billing_null_key",
            inputs.billing.filter(col("mes_venc") == due_month),
            all_not_null(FUNDING_KEY),
        ),
        _count_dropped_rows(
            "billing_tied_top",
            _check_funding_ties(inputs.billing, due_month),
            col("is_sole"),
        ),
        _count_dropped_rows(
            "engagement_bad_key",
            engagement_counts,
            all_not_null(ENROLMENT_KEY) & (n_rows == 1),
            n_rows,
        ),
        _count_dropped_rows(
            "student_without_campus", students, col("unidade_mkt").isNotNull()
        ),
    ]
    return union_all(drop_counts).withColumn(
        "dropped_share", try_divide("n_dropped", "n_checked")
    )


@job
def source_match_coverage(
    spark: SparkSession, data_dir: str, *, due_month: int = DUE_MONTH
) -> DataFrame:
    """Count, per campus code, the enrolments matched in calls, grants, billing and engagement, or in none of them."""
    inputs = StudyInputs.read(spark, data_dir)
    campus_enrolment_key = ["iunicodempresa", *ENROLMENT_KEY]
    cpf_join_key = {"alucpf_weon": "contact_identifier"}
    enrolments = (
        flag_matched(
            inputs.enrolments.filter(all_not_null(campus_enrolment_key)),
            filter_identified_calls(inputs.calls),
            cpf_join_key,
            "calls",
        )
        .groupBy(*campus_enrolment_key)
        .agg(bool_or("calls").alias("calls"))
    )
    sources = {
        "grants": inputs.grants,
        "billing": inputs.billing.filter(col("mes_venc") == due_month),
        "engagement": inputs.engagement.withColumn(
            "espcod", key_from_string(col("cod_curso"))
        ),
    }
    source_flags = (
        union_all(
            df.select(*ENROLMENT_KEY, lit(name).alias("source"))
            for name, df in sources.items()
        )
        .groupBy(*ENROLMENT_KEY)
        .agg(*(bool_or(col("source") == name).alias(name) for name in sources))
        .withColumn("mentioned", lit(True))
    )
    return (
        enrolments.join(source_flags, ENROLMENT_KEY, "left")
        .groupBy("iunicodempresa")
        .agg(
            count("*").alias("n_enrolments"),
            *(count_if(name).alias(f"n_with_{name}") for name in ("calls", *sources)),
            count_if(~col("calls") & col("mentioned").isNull()).alias("n_with_none"),
        )
    )
