"""Service desk contact rates by course phase, funding and payment status."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, log1p, when

from quadrangle.catalog import job
from quadrangle.functions.billing import IN_ARREARS, NOT_BILLED, PARTLY_IN_ARREARS
from quadrangle.functions.numeric import sum_or_zero
from quadrangle.functions.students import COURSE_PHASES, FUNDING_CLASSES
from quadrangle.operators.grouping import add_cumulative_counts, histogram, quantile
from quadrangle.operators.rows import literal_table
from quadrangle.plans.enrolments.master import TRAITS, build_master
from quadrangle.plans.study.inputs import DUE_MONTH, SEMESTER, StudyInputs

# Indicator variables for the regression. The reference category is a paying mid-course student not in arrears.
INDICATORS = (
    *(
        ("fase_curso", COURSE_PHASES[name])
        for name in ("calouro", "formando", "formado")
    ),
    *(("bolsa_aluno", FUNDING_CLASSES[name]) for name in ("bolsista", "fies", "pep")),
    ("sit_fin", IN_ARREARS),
    ("sit_fin", PARTLY_IN_ARREARS),
)


@job
def contact_rate_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    semester: str = SEMESTER,
) -> DataFrame:
    """Compare calls per enrolment across every combination of the three dimensions; ``ALL`` marks a total.

    The cube is computed from a histogram of call counts, so the enrolments are aggregated once, not eight times.
    """
    master = build_master(
        StudyInputs.read(spark, data_dir), due_month, semester
    ).fillna({"sit_fin": NOT_BILLED})
    counts = histogram(master, TRAITS, col("qtd_chamadas"))
    for dimension in TRAITS:
        counts = counts.withColumn(dimension, explode(array(dimension, lit("ALL"))))
    cube = counts.groupBy(*TRAITS, "value").agg(F.sum("n").alias("n"))
    return (
        add_cumulative_counts(cube, TRAITS)
        .groupBy(*TRAITS)
        .agg(
            F.sum("n").alias("n_enrolments"),
            sum_or_zero(when(col("value") > 0, col("n"))).alias("n_callers"),
            (F.sum(col("value") * col("n")) / F.sum("n")).alias("mean_calls"),
            quantile(0.5).alias("median_calls"),
            quantile(0.9).alias("p90_calls"),
        )
    )


@job
def contact_rate_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 1.0,
    due_month: int = DUE_MONTH,
    semester: str = SEMESTER,
) -> DataFrame:
    """Fit a ridge regression of ``log(1 + calls)`` on the three dimensions, with an unpenalised intercept.

    Each dimension has at most four values, so one aggregation reduces the enrolments to at most 64 groups, and the
    normal equations over those groups give the exact solution.
    """
    groups = (
        build_master(StudyInputs.read(spark, data_dir), due_month, semester)
        .groupBy(*TRAITS)
        .agg(count("*").alias("n"), F.sum(log1p("qtd_chamadas")).alias("response"))
        .collect()
    )
    terms = ["intercept", *(value for _, value in INDICATORS)]
    design = np.array(
        [
            [1, *(group[column] == value for column, value in INDICATORS)]
            for group in groups
        ],
        dtype=np.int64,
    )
    design = design.reshape(len(groups), len(terms))
    gram = design.T * np.array([group.n for group in groups], dtype=np.int64) @ design
    coefficients = np.zeros(len(terms))
    if groups:
        ridge = np.diag([0.0] + [penalty] * len(INDICATORS))
        coefficients = np.linalg.solve(
            gram + ridge, design.T @ [group.response for group in groups]
        )
    rows = zip(terms, gram.diagonal().tolist(), coefficients.tolist())
    return literal_table(
        spark, rows, "term string, n_enrolments bigint, coefficient double"
    )
