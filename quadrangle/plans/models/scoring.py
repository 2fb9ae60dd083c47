"""Shared training, persistence, scoring and evaluation for the binary classifiers behind the risk scores."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    try_divide,
    when,
)

from quadrangle.operators.sliced import SlicedWindow, sum_before
from quadrangle.session import materialize, resolve_output_folder
from quadrangle.sources.reports import report_export

# One in every N students is held out for the test set. All students are scored.
TEST_SPLIT_MODULUS = 5
RIDGE_PENALTY = 1e-4
# Floating-point sums in training depend on task completion order. Rounding the weights keeps scores reproducible.
WEIGHT_DECIMALS = 6


def split_by_student() -> Column:
    """Assign each row to ``test`` or ``train``, keeping a student's enrolments in one split to prevent leakage."""
    return when(col("alucod") % TEST_SPLIT_MODULUS == 0, "test").otherwise("train")


def train(
    examples: DataFrame, label_col: str, features: Sequence[Column], path: str
) -> None:
    """Fit a logistic regression and save it to ``path``. Fitting takes only a few passes over the data."""
    labelled = examples.select(
        col(label_col).cast("double").alias("label"), array(*features).alias("values")
    )
    # One all-zero example per class acts as a prior, so a model can be fitted on empty or single-class data.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        "id", array_repeat(lit(0.0), len(features))
    )
    vectors = labelled.union(prior).select(
        "label", array_to_vector(col("values")).alias("features")
    )
    GeneralizedLinearRegression(family="binomial", regParam=RIDGE_PENALTY).fit(
        vectors
    ).save(path)


def score(examples: DataFrame, features: Sequence[Column], path: str) -> DataFrame:
    """Add a ``score`` column with the saved model's predicted probability of the positive class."""
    model = GeneralizedLinearRegressionModel.load(path)
    intercept, *weights = (
        round(float(weight), WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        lit(intercept),
    )
    return examples.withColumn("score", 1 / (1 + exp(-log_odds)))


def evaluate_scores(
    examples: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC (ties count as half) and the mean of each score column, one row per ``method``."""
    n_positive = col("n_yes")
    n_negative = col("n_no")
    counts = (
        examples.unpivot([label_col], list(score_cols), "method", "value")
        .groupBy("method", "value")
        .agg(
            count_if(col(label_col) == 1).alias("n_yes"),
            count_if(col(label_col) == 0).alias("n_no"),
        )
    )
    return (
        SlicedWindow(["method"], ["value"])
        .apply(counts, no_below=sum_before(n_negative))
        .groupBy("method")
        .agg(
            F.sum(n_positive + n_negative).alias("n_examples"),
            try_divide(
                F.sum(n_positive * (col("no_below") + n_negative / 2)),
                F.sum(n_positive).cast("double") * F.sum(n_negative),
            ).alias("auc"),
            (
                F.sum(col("value") * (n_positive + n_negative))
                / F.sum(n_positive + n_negative)
            ).alias("mean_value"),
            (F.sum(n_positive) / F.sum(n_positive + n_negative)).alias("share_of_ones"),
        )
    )


def fit_and_score(
    examples: DataFrame,
    name: str,
    label_col: str,
    features: Sequence[Column],
    output_dir: str | None,
) -> DataFrame:
    """Fit on the ``train`` split, score all examples with the saved model, and evaluate on the ``test`` split.

    Saves the model to ``<name>_model``, the scores to ``<name>_scores`` and a comparison against the ``baseline``
    column to ``<name>_quality``. Null baselines are imputed with the training mean for that comparison.
    """
    folder = resolve_output_folder(examples.sparkSession, output_dir)
    model_path = f"{folder}/{name}_model/{uuid.uuid4().hex}"
    examples = materialize(examples)
    train_df = examples.filter(col("split_name") == "train")
    train(train_df, label_col, features, model_path)
    scored = report_export(
        score(examples, features, model_path), folder, f"{name}_scores"
    )

    baseline = coalesce("baseline", train_df.agg(avg("baseline")).scalar())
    test_df = scored.filter(col("split_name") == "test").withColumn(
        "baseline", baseline
    )
    metrics = evaluate_scores(test_df, label_col, ["score", "baseline"]).withColumn(
        "model_path", lit(model_path)
    )
    report_export(metrics, folder, f"{name}_quality")
    return scored
