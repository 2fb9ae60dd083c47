"""Attribution of calls to students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when

from quadrangle.catalog import job
from quadrangle.functions.numeric import sum_or_zero
from quadrangle.functions.text import clean_cpf
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.ranking import top_per_key
from quadrangle.operators.rows import evaluate_once
from quadrangle.plans.study.summaries import count_calls
from quadrangle.sources.extracts import read_extracts


@job
def call_identifier_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per student taxpayer ID that exact matching misses due to punctuation, spaces or lost leading zeros.

    Calls are pre-aggregated by raw identifier, so each variant is normalised only once.
    """
    enrolments, calls = read_extracts(spark, data_dir, ["alunos", "chamadas"])
    known_ids = enrolments.select("alucpf_weon").distinct()
    id_variants = count_calls(calls).join(
        known_ids, col("contact_identifier") == col("alucpf_weon"), "left"
    )
    n_exact = sum_or_zero(when(col("alucpf_weon").isNotNull(), col("qtd_chamadas")))
    callers = grouped_measures(
        id_variants.withColumn(
            "cpf", evaluate_once(clean_cpf(col("contact_identifier")))
        ),
        ["cpf"],
        n_calls=F.sum("qtd_chamadas"),
        n_spellings=count("*"),
        n_exact=n_exact,
        n_recovered=F.sum("qtd_chamadas") - n_exact,
    )
    enrolments_with_cpf = enrolments.withColumn(
        "cpf", evaluate_once(clean_cpf(col("alucpf_weon")))
    )
    students = grouped_measures(
        enrolments_with_cpf, ["cpf"], n_students=count_distinct("alucod")
    )
    return callers.join(students, "cpf")


@job
def top_callers_per_campus(
    spark: SparkSession, data_dir: str, *, n_callers: int = 10
) -> DataFrame:
    """Return each campus's most frequent callers, with their share of its total call volume."""
    enrolments, calls = read_extracts(spark, data_dir, ["alunos", "chamadas"])
    campus_key = ["iunicodempresa"]
    students = (
        enrolments.select(*campus_key, col("alucpf_weon").alias("contact_identifier"))
        .dropna()
        .distinct()
    )
    callers = students.join(count_calls(calls), "contact_identifier")
    totals = callers.groupBy(*campus_key).agg(
        F.sum("qtd_chamadas").alias("campus_calls")
    )
    return (
        top_per_key(
            callers,
            campus_key,
            [desc("qtd_chamadas"), "contact_identifier"],
            n_callers,
            "caller_rank",
        )
        .join(totals, campus_key)
        .withColumn("call_share", col("qtd_chamadas") / col("campus_calls"))
        .select(
            *campus_key,
            "caller_rank",
            "contact_identifier",
            "qtd_chamadas",
            "call_share",
        )
    )
