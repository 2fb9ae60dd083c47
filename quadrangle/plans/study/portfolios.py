"""Randomly assign the students of the pilot campuses to consultant portfolios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quadrangle.catalog import job
from quadrangle.functions.draws import assign_consultant
from quadrangle.operators.joins import semi_join
from quadrangle.plans.study.consolidation import consolidate_students
from quadrangle.plans.study.inputs import (
    CONSULTANTS,
    DUE_MONTH,
    PILOT_CAMPUSES,
    SEED,
    StudyInputs,
)
from quadrangle.plans.study.profiles import CAMPUS_KEY, profile_students
from quadrangle.session import materialize
from quadrangle.sources.reports import report_export
from quadrangle.sources.schemas import ENROLMENT_KEY

PORTFOLIO_KEY = [*CAMPUS_KEY, "consultor"]
PILOT_STUDENTS_REPORT = "alunos_alvo"
PORTFOLIO_REPORT = "carteira"


def in_pilot(pilot_campuses: Sequence[str]) -> Column:
    """Return a predicate that is true when the campus name exactly matches a pilot campus."""
    return col("unidade_mkt").isin(*pilot_campuses)


def select_target_units(df: DataFrame, pilot_campuses: Sequence[str]) -> DataFrame:
    """Filter student or profile rows to the pilot campuses and set ``flag_unidade_alvo``."""
    return df.filter(in_pilot(pilot_campuses)).withColumn("flag_unidade_alvo", lit(1))


def _load_pilot_inputs(
    spark: SparkSession, data_dir: str, pilot_campuses: Sequence[str]
) -> StudyInputs:
    """Load the study inputs, prefiltered to pilot students to avoid aggregating and joining other rows."""
    inputs = StudyInputs.read(spark, data_dir)
    campuses = inputs.campuses.filter(in_pilot(pilot_campuses))
    # Materialize this small table so Spark knows its size and can filter the large sources at scan time.
    pilot_enrolments = materialize(
        semi_join(inputs.enrolments, campuses, ["iunicodempresa"], null_safe=True)
    )
    return inputs._replace(
        enrolments=pilot_enrolments,
        calls=semi_join(
            inputs.calls, pilot_enrolments, {"contact_identifier": "alucpf_weon"}
        ),
        **{
            name: semi_join(getattr(inputs, name), pilot_enrolments, ["alucod"])
            for name in ("grants", "billing", "engagement")
        },
    )


def assign_random_portfolios(
    students: DataFrame, pilot_campuses: Sequence[str], consultants: int, seed: int
) -> DataFrame:
    """Filter to pilot students and randomly assign a consultant (``consultor``) to each enrolment."""
    pilot_students = select_target_units(students, pilot_campuses)
    return pilot_students.withColumn(
        "consultor", assign_consultant(ENROLMENT_KEY, consultants, seed)
    )


@job
def pilot_campus_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    pilot_campuses: Sequence[str] = PILOT_CAMPUSES,
) -> DataFrame:
    """Profile each pilot campus as the baseline for its portfolios."""
    students = consolidate_students(
        _load_pilot_inputs(spark, data_dir, pilot_campuses),
        due_month,
        with_engagement=False,
    )
    return select_target_units(profile_students(students, CAMPUS_KEY), pilot_campuses)


@job
def pilot_student_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    pilot_campuses: Sequence[str] = PILOT_CAMPUSES,
    consultants: int = CONSULTANTS,
    seed: int = SEED,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the students of the pilot campuses with their randomly assigned consultants."""
    students = consolidate_students(
        _load_pilot_inputs(spark, data_dir, pilot_campuses), due_month
    )
    assignments = assign_random_portfolios(students, pilot_campuses, consultants, seed)
    return report_export(
        assignments, output_dir, PILOT_STUDENTS_REPORT, file_format=file_format
    )


@job
def consultant_portfolio_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    pilot_campuses: Sequence[str] = PILOT_CAMPUSES,
    consultants: int = CONSULTANTS,
    seed: int = SEED,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the profile measures per consultant portfolio, to check whether the random assignment is balanced."""
    students = consolidate_students(
        _load_pilot_inputs(spark, data_dir, pilot_campuses),
        due_month,
        with_engagement=False,
    )
    assignments = assign_random_portfolios(students, pilot_campuses, consultants, seed)
    return report_export(
        profile_students(assignments, PORTFOLIO_KEY),
        output_dir,
        PORTFOLIO_REPORT,
        PORTFOLIO_KEY,
        file_format,
    )
