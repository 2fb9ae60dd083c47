"""Student profiles aggregated at campus, state, brand and network level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, grouping, when

from quadrangle.catalog import job
from quadrangle.functions.measures import profile_measures
from quadrangle.operators.grouping import grouped_measures
from quadrangle.plans.study.consolidation import consolidate_students
from quadrangle.plans.study.inputs import DUE_MONTH, StudyInputs
from quadrangle.sources.reports import report_export

CAMPUS_KEY = ["unidade_mkt"]
CAMPUS_REPORT = "unidades_tipo"


def profile_students(students: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group the consolidated students by ``keys`` and compute the twenty profile measures."""
    return grouped_measures(students, keys, **profile_measures())


def load_students_for_profiling(
    spark: SparkSession, data_dir: str, due_month: int
) -> DataFrame:
    """Build the consolidated student table without the engagement columns, which no profile measure uses."""
    return consolidate_students(
        StudyInputs.read(spark, data_dir), due_month, with_engagement=False
    )


@job
def campus_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export each campus's student count, mean fee, call rate, funding mix, phase mix and payment rate."""
    campus_profiles = profile_students(
        load_students_for_profiling(spark, data_dir, due_month), CAMPUS_KEY
    )
    return report_export(
        campus_profiles, output_dir, CAMPUS_REPORT, CAMPUS_KEY, file_format
    )


@job
def network_profile_rollup(
    spark: SparkSession, data_dir: str, *, due_month: int = DUE_MONTH
) -> DataFrame:
    """Roll up student rows into profile measures by brand and state, by brand, and for the whole network."""
    level = (
        when(grouping("marca") == 1, "network")
        .when(grouping("uf") == 1, "brand")
        .otherwise("state")
    )
    measures = profile_measures()
    return (
        load_students_for_profiling(spark, data_dir, due_month)
        .filter(col("unidade_mkt").isNotNull())
        .rollup("marca", "uf")
        .agg(
            level.alias("level_name"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level_name", "marca", "uf", *measures)
    )
