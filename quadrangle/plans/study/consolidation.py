"""Build the consolidated student table by joining enrolments with the other five sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadrangle.catalog import job
from quadrangle.functions.students import COURSE_PHASES, course_phase, funding_class
from quadrangle.functions.text import key_from_string, key_to_string, not_blank
from quadrangle.operators.joins import lookup
from quadrangle.plans.study.inputs import DUE_MONTH, StudyInputs
from quadrangle.plans.study.summaries import (
    clean_engagement,
    count_calls,
    select_primary_funding,
    summarise_billing,
    summarise_grants,
)
from quadrangle.sources.reports import report_export
from quadrangle.sources.schemas import ENROLMENT_KEY

CONSOLIDATED_TABLE = "alunos_consolidado"
GRADUATED_REPORT = "formados"


def classify_students(students: DataFrame) -> DataFrame:
    """Add the course phase (``fase_curso``) and the funding class (``bolsa_aluno``)."""
    return students.withColumns(
        {
            "fase_curso": course_phase(col("etapa_turma"), col("espduracao")),
            "bolsa_aluno": funding_class(col("sit_bolsa"), col("bolsa_prioridade")),
        }
    )


def consolidate_students(
    inputs: StudyInputs,
    due_month: int = DUE_MONTH,
    *,
    semester: str | None = None,
    with_engagement: bool = True,
) -> DataFrame:
    """Join calls, scholarships, billing, campus and engagement onto the enrolments, and classify them.

    Each enrolment yields one row per scholarship semester (unless filtered by ``semester``) and matching campus
    row. The engagement join only adds columns, so callers that do not need them can set ``with_engagement=False``.
    """
    grants = (
        inputs.grants
        if semester is None
        else inputs.grants.filter(col("semestre_bolsa") == semester)
    )
    funding = select_primary_funding(summarise_billing(inputs.billing, due_month))
    # Join the per-enrolment summaries to each other first, so the student rows are shuffled once for all of them.
    summaries = summarise_grants(grants).join(funding, ENROLMENT_KEY, "full")
    engagement_cols = []
    if with_engagement:
        engagement = clean_engagement(
            inputs.engagement.withColumn("cod_curso", key_from_string(col("cod_curso")))
        )
        summaries = summaries.join(engagement, ENROLMENT_KEY, "full")
        engagement_cols = engagement.drop(*ENROLMENT_KEY).columns

    students = inputs.enrolments.filter(not_blank(col("alucpf_weon")))
    students = lookup(
        students, count_calls(inputs.calls), {"alucpf_weon": "contact_identifier"}
    )
    students = lookup(students, summaries, ENROLMENT_KEY)
    students = lookup(students, inputs.campuses, ["iunicodempresa"], null_safe=True)
    students = students.select(
        *students.drop(*engagement_cols).columns, *engagement_cols
    )
    return classify_students(
        students.withColumn("espcod", key_to_string(col("espcod")))
    )


def filter_past_course_end(students: DataFrame) -> DataFrame:
    """Return the consolidated students whose stage exceeds their course duration."""
    return students.filter(col("fase_curso") == COURSE_PHASES["formado"])


@job
def student_consolidation(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    semester: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save the consolidated student table, the base table for the rest of the campus study."""
    students = consolidate_students(
        StudyInputs.read(spark, data_dir), due_month, semester=semester
    )
    return report_export(students, output_dir, CONSOLIDATED_TABLE)


@job
def graduated_students_export(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the students who are still enrolled although their stage is past the end of their course."""
    graduated = filter_past_course_end(
        consolidate_students(StudyInputs.read(spark, data_dir), due_month)
    )
    return report_export(
        graduated, output_dir, GRADUATED_REPORT, file_format=file_format
    )
