"""Unpaid instalments by campus and by enrolment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, row_number

from quadrangle.catalog import job
from quadrangle.functions.billing import instalment_columns
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import lookup
from quadrangle.operators.rows import all_not_null
from quadrangle.sources.extracts import read_extract, read_extracts
from quadrangle.sources.schemas import ENROLMENT_KEY


def select_instalments(billing: DataFrame) -> DataFrame:
    """Return valid billing lines with a non-null enrolment key, adding ``paid`` and ``unpaid`` flags and amounts."""
    return billing.withColumns(instalment_columns()).filter(
        all_not_null(ENROLMENT_KEY) & (col("valid") == 1)
    )


@job
def monthly_arrears_by_campus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed and unpaid amounts per campus and due month, with a running total of arrears.

    An enrolment with several campus codes is assigned to the smallest, to avoid double counting.
    """
    enrolments, billing = read_extracts(spark, data_dir, ["alunos", "sit_financeira"])
    campuses = grouped_measures(
        enrolments, ENROLMENT_KEY, iunicodempresa=F.min("iunicodempresa")
    )
    monthly_totals = grouped_measures(
        lookup(select_instalments(billing), campuses, ENROLMENT_KEY, "inner"),
        ["iunicodempresa", "mes_venc"],
        n_lines=count("*"),
        n_unpaid=F.sum("unpaid"),
        billed_amount=F.sum("billed_amount"),
        unpaid_amount=F.sum("unpaid_amount"),
        unpaid_share=avg("unpaid"),
    )
    cumulative_window = Window.partitionBy("iunicodempresa").orderBy("mes_venc")
    return monthly_totals.withColumn(
        "unpaid_to_date", F.sum("unpaid_amount").over(cumulative_window)
    )


@job
def arrears_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each enrolment's streaks of consecutive months with an unpaid instalment, for debt collection."""
    unpaid = select_instalments(read_extract(spark, data_dir, "sit_financeira")).filter(
        (col("unpaid") == 1) & col("mes_venc").between(1, 12)
    )
    # Gaps and islands over at most twelve rows per enrolment: month minus row number is constant within a streak.
    monthly_totals = unpaid.groupBy(*ENROLMENT_KEY, "mes_venc").agg(
        F.sum("unpaid_amount").alias("unpaid_amount")
    )
    streak_id = col("mes_venc") - row_number().over(
        Window.partitionBy(*ENROLMENT_KEY).orderBy("mes_venc")
    )
    return (
        monthly_totals.withColumn("streak", streak_id)
        .groupBy(*ENROLMENT_KEY, "streak")
        .agg(
            F.min("mes_venc").alias("first_month"),
            F.max("mes_venc").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.sum("unpaid_amount").alias("unpaid_amount"),
        )
        .drop("streak")
    )
