"""Random sampling of students for each campus's satisfaction survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from quadrangle.catalog import job
from quadrangle.functions.draws import seeded_hash
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import lookup
from quadrangle.operators.sliced import SlicedWindow, sum_before, sum_overall
from quadrangle.plans.study.inputs import SEED
from quadrangle.sources.extracts import read_extracts


@job
def campus_survey_sample(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Draw a simple random sample of students per campus, up to its survey sample size (``amostra_nps``).

    Students are selected in seeded hash order. ``sample_weight`` is the number of students each one represents.
    """
    enrolments, campuses = read_extracts(spark, data_dir, ["alunos", "unidades"])
    campus_key = ["iunicodempresa"]
    student_key = ["iunicodempresa", "alucod"]
    sample_sizes = grouped_measures(
        campuses.filter(col("amostra_nps") > 0), campus_key, target=F.max("amostra_nps")
    )
    population = (
        enrolments.select(*student_key)
        .dropna()
        .distinct()
        .withColumn("lot", seeded_hash(student_key, seed))
    )
    ranked = SlicedWindow(campus_key, ["lot", "alucod"]).apply(
        population, n_ahead=sum_before(lit(1)), n_students=sum_overall(lit(1))
    )
    return (
        lookup(ranked, sample_sizes, campus_key, "inner")
        .filter(col("n_ahead") < col("target"))
        .select(
            *campus_key,
            (col("n_ahead") + 1).cast("int").alias("draw_no"),
            "alucod",
            "n_students",
            (col("n_students") / least("target", "n_students")).alias("sample_weight"),
        )
    )
