"""Predict the probability that an on-campus student re-enrols from engagement data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when, zeroifnull

from quadrangle.catalog import job
from quadrangle.functions.numeric import flag, is_finite
from quadrangle.operators.joins import lookup
from quadrangle.plans.models.scoring import fit_and_score, split_by_student
from quadrangle.plans.study.summaries import ENGAGEMENT_SCORES, clean_engagement
from quadrangle.session import materialize, resolve_output_folder
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.reports import report_export
from quadrangle.sources.schemas import ENROLMENT_KEY

LABEL = "rematriculado"
FLAGS = ("aluno_ativo", "historico_academico_192", "confirmou_horario", "acesso_ava")
# Smoothing pseudo-count: adding this many enrolments at the overall rate shrinks the effects of rare offer types.
PRIOR_ENROLMENTS = 20


def compute_offer_effects(training: DataFrame) -> DataFrame:
    """Target-encode each offer type, including null, as its smoothed re-enrolment log-odds minus the overall log-odds.

    The encoding is joined on as a single feature, so it scales to any number of offer types.
    """
    overall_rate = training.agg((F.sum(LABEL) + 1) / (count("*") + 2)).scalar()
    offer_counts = training.groupBy("tipo_oferta").agg(
        F.sum(LABEL).alias("n_yes"), count("*").alias("n")
    )
    rate = (col("n_yes") + PRIOR_ENROLMENTS * overall_rate) / (
        col("n") + PRIOR_ENROLMENTS
    )
    return offer_counts.select(
        "tipo_oferta",
        log(rate / (1 - rate) * (1 - overall_rate) / overall_rate).alias(
            "offer_effect"
        ),
    )


def engagement_features() -> list[Column]:
    """Build offer type, flag and score features, with missing-value indicators so that no rows are dropped."""
    features = [zeroifnull("offer_effect")]
    for name in FLAGS:
        features += [flag(col(name) == 1), flag(col(name).isNull())]
    for name in ENGAGEMENT_SCORES:
        has_score = is_finite(col(name))
        features += [when(has_score, col(name) / 100).otherwise(0.0), flag(~has_score)]
    return features


@job
def reenrolment_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each on-campus enrolment's re-enrolment probability, so that consultants can call at-risk students."""
    examples = clean_engagement(
        read_extract(spark, data_dir, "engajamento")
    ).withColumns(
        {
            "split_name": when(col(LABEL).isin(0, 1), split_by_student()).otherwise(
                "unlabelled"
            ),
            "baseline": col("engajamento_academico"),
        }
    )
    folder = resolve_output_folder(spark, output_dir)
    examples = materialize(examples)
    offer_effects = report_export(
        compute_offer_effects(examples.filter("split_name = 'train'")),
        folder,
        "reenrolment_offer_effects",
    )
    examples = lookup(examples, offer_effects, ["tipo_oferta"], null_safe=True)
    scored = fit_and_score(
        examples, "reenrolment", LABEL, engagement_features(), folder
    )
    return scored.select(*ENROLMENT_KEY, "split_name", LABEL, "score")
