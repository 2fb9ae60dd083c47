"""The enrolment master: exactly one row per enrolment.

The consolidated student table fans out an enrolment for each semester and campus row, and drops billing and engagement
on ties and duplicates. The master resolves these cases deterministically, so row counts can be used as headcounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from quadrangle.catalog import job
from quadrangle.functions.numeric import round_for_comparison
from quadrangle.functions.text import key_from_string, not_blank
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import lookup
from quadrangle.operators.ranking import first_per_key
from quadrangle.operators.rows import all_not_null
from quadrangle.plans.study.consolidation import classify_students
from quadrangle.plans.study.inputs import DUE_MONTH, SEMESTER, StudyInputs
from quadrangle.plans.study.summaries import (
    count_calls,
    filter_on_campus,
    summarise_billing,
    summarise_grants,
)
from quadrangle.sources.reports import report_export
from quadrangle.sources.schemas import ENROLMENT_KEY

MASTER_TABLE = "enrolment_master"
FUNDING_COLUMNS = ("bolsa_prioridade", "ticket_medio", "sit_fin")
MASTER_COLUMNS = (
    *ENROLMENT_KEY,
    "alucpf_weon",
    "iunicodempresa",
    "unidade_mkt",
    "qtd_chamadas",
    "sit_bolsa",
    *FUNDING_COLUMNS,
    "engajamento_academico",
    "fase_curso",
    "bolsa_aluno",
)
# The dimensions used to classify an enrolment: course phase, funding and payment status.
TRAITS = ["fase_curso", "bolsa_aluno", "sit_fin"]


def select_main_funding(fundings: DataFrame) -> DataFrame:
    """Select the funding with the highest mean fee for each enrolment, breaking ties by name."""
    sort_keys = [round_for_comparison(col("ticket_medio")).desc(), "bolsa_prioridade"]
    return first_per_key(fundings, ENROLMENT_KEY, sort_keys).select(
        *ENROLMENT_KEY, *FUNDING_COLUMNS
    )


def _deduplicate_enrolments(enrolments: DataFrame) -> DataFrame:
    valid_enrolments = enrolments.filter(
        all_not_null(ENROLMENT_KEY) & not_blank(col("alucpf_weon"))
    )
    tie_breakers = map(asc_nulls_last, ("iunicodempresa", "espduracao", "alucpf_weon"))
    return first_per_key(
        valid_enrolments, ENROLMENT_KEY, [desc_nulls_last("etapa_turma"), *tie_breakers]
    )


def build_master(
    inputs: StudyInputs, due_month: int = DUE_MONTH, semester: str = SEMESTER
) -> DataFrame:
    """Build one row per enrolment with its campus, call count, scholarship, main funding and highest engagement score."""
    scholarships = summarise_grants(
        inputs.grants.filter(col("semestre_bolsa") == semester)
    )
    funding = select_main_funding(summarise_billing(inputs.billing, due_month))
    engagement = filter_on_campus(inputs.engagement).withColumn(
        "espcod", key_from_string(col("espcod"))
    )
    scores = grouped_measures(
        engagement, ENROLMENT_KEY, engajamento_academico=F.max("engajamento_academico")
    )
    campus_names = grouped_measures(
        inputs.campuses, ["iunicodempresa"], unidade_mkt=F.min("unidade_mkt")
    )

    # All four DataFrames are unique on the enrolment key, so the joins share one partitioning and have no key skew.
    master = _deduplicate_enrolments(inputs.enrolments)
    for summary in (scholarships, funding, scores):
        master = master.join(summary, ENROLMENT_KEY, "left")
    master = lookup(
        master, count_calls(inputs.calls), {"alucpf_weon": "contact_identifier"}
    )
    master = lookup(master, campus_names, ["iunicodempresa"])
    return classify_students(master).fillna({"qtd_chamadas": 0}).select(*MASTER_COLUMNS)


def enrolments_with_campus(
    spark: SparkSession, data_dir: str, due_month: int, semester: str
) -> DataFrame:
    """Return the master rows with a non-null campus name."""
    return build_master(StudyInputs.read(spark, data_dir), due_month, semester).filter(
        col("unidade_mkt").isNotNull()
    )


@job
def enrolment_master(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    semester: str = SEMESTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save a table with exactly one row per enrolment, with ties and duplicates resolved."""
    return report_export(
        build_master(StudyInputs.read(spark, data_dir), due_month, semester),
        output_dir,
        MASTER_TABLE,
    )
