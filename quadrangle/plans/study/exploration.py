"""Exploratory jobs for manually inspecting the study's sources and summaries."""

from __future__ import annotations

from types import EllipsisType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quadrangle.catalog import job
from quadrangle.functions.billing import instalment_columns
from quadrangle.operators.grouping import describe_numeric, distinct_count
from quadrangle.operators.rows import all_not_null, head_rows
from quadrangle.plans.study.inputs import DUE_MONTH
from quadrangle.plans.study.summaries import (
    FUNDING_KEY,
    SCHOLARSHIP_KEY,
    clean_engagement,
    summarise_billing,
)
from quadrangle.sources.extracts import read_extract


@job
def engagement_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric column of the raw engagement extract."""
    return describe_numeric(read_extract(spark, data_dir, "engajamento"))


@job
def scholarship_student_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct students who hold a scholarship in any course or semester."""
    grants = read_extract(spark, data_dir, "convenio").filter(
        all_not_null(SCHOLARSHIP_KEY)
    )
    return distinct_count(grants, "alucod", "n_students")


@job
def billing_preview(
    spark: SparkSession, data_dir: str, *, n_rows: int = 50, due_month: int = DUE_MONTH
) -> DataFrame:
    """Return the first rows of the billing summary, sorted by key for deterministic output."""
    return head_rows(
        summarise_billing(read_extract(spark, data_dir, "sit_financeira"), due_month),
        n_rows,
        FUNDING_KEY,
    )


@job
def engagement_preview(
    spark: SparkSession, data_dir: str, *, n_rows: int = 20
) -> DataFrame:
    """Return the first rows of the raw engagement extract, sorted by all columns for deterministic output."""
    engagement = read_extract(spark, data_dir, "engajamento")
    return head_rows(engagement, n_rows, engagement.columns)


@job
def billing_line_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the billing rule flags to every billing line, so an enrolment's status can be traced to its lines."""
    return read_extract(spark, data_dir, "sit_financeira").withColumns(
        instalment_columns()
    )


@job
def engagement_student_lookup(
    spark: SparkSession, data_dir: str, *, student: int | None | EllipsisType = ...
) -> DataFrame:
    """Return one student's cleaned engagement rows, defaulting to the smallest id. A null id matches no rows."""
    engagement = clean_engagement(read_extract(spark, data_dir, "engajamento"))
    student_id = (
        engagement.agg(F.min("alucod")).scalar() if student is ... else lit(student)
    )
    return engagement.filter(col("alucod") == student_id)
