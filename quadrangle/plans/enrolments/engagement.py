"""Engagement funnel per campus, from active enrolment to online study."""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from quadrangle.catalog import job
from quadrangle.functions.text import key_to_string
from quadrangle.plans.study.summaries import clean_engagement
from quadrangle.sources.extracts import read_extracts
from quadrangle.sources.schemas import ENROLMENT_KEY

# Funnel stages in order, each mapped to the flag column required to pass it.
STAGES = {
    "n_active": "aluno_ativo",
    "n_reenrolled": "rematriculado",
    "n_confirmed": "confirmou_horario",
    "n_online": "acesso_ava",
}


@job
def engagement_funnel_by_campus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per campus code, enrolments with engagement data and those active, re-enrolled, confirmed and online."""
    enrolments, engagement = read_extracts(spark, data_dir, ["alunos", "engajamento"])
    stage_conditions = accumulate((col(flag) == 1 for flag in STAGES.values()), and_)
    return (
        enrolments.select("iunicodempresa", *ENROLMENT_KEY)
        .dropna()
        .distinct()
        .withColumn("espcod", key_to_string(col("espcod")))
        .join(
            clean_engagement(engagement).withColumn("measured", lit(True)),
            ENROLMENT_KEY,
            "left",
        )
        .groupBy("iunicodempresa")
        .agg(
            count("*").alias("n_enrolments"),
            count("measured").alias("n_measured"),
            *(
                count_if(condition).alias(stage)
                for stage, condition in zip(STAGES, stage_conditions)
            ),
            avg("engajamento_ac").alias("mean_ac"),
            avg("engajamento_academico").alias("mean_academico"),
        )
    )
