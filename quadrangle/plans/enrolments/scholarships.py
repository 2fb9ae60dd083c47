"""Scholarship changes between semesters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from quadrangle.catalog import job
from quadrangle.functions.numeric import round_for_comparison, is_finite
from quadrangle.functions.students import FULL_SCHOLARSHIP, scholarship_class
from quadrangle.plans.study.inputs import SEMESTER
from quadrangle.plans.study.summaries import summarise_grants
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.schemas import ENROLMENT_KEY


@job
def scholarship_semester_change(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier: str = "2019.2",
    later: str = SEMESTER,
) -> DataFrame:
    """Classify each enrolment's scholarship change between two semesters and flag the loss of a full scholarship."""
    semester = col("semestre_bolsa")
    percent = col("percentual_bolsa")
    before = col("percent_before")
    after = col("percent_after")
    change_type = (
        when(~col("held_before"), "gained")
        .when(~col("held_after"), "lost")
        .when(~(is_finite(before) & is_finite(after)), "unknown")
        .when(round_for_comparison(after) > round_for_comparison(before), "raised")
        .when(round_for_comparison(after) < round_for_comparison(before), "cut")
        .otherwise("same")
    )
    lost_full = (scholarship_class(before) == FULL_SCHOLARSHIP) & (
        scholarship_class(after) != FULL_SCHOLARSHIP
    )
    return (
        summarise_grants(
            read_extract(spark, data_dir, "convenio").filter(
                semester.isin(earlier, later)
            )
        )
        .groupBy(*ENROLMENT_KEY)
        .agg(
            bool_or(semester == earlier).alias("held_before"),
            bool_or(semester == later).alias("held_after"),
            F.max(when(semester == earlier, percent)).alias("percent_before"),
            F.max(when(semester == later, percent)).alias("percent_after"),
        )
        .select(
            *ENROLMENT_KEY,
            before,
            after,
            change_type.alias("change_type"),
            lost_full.alias("lost_full"),
        )
    )
