"""K-means clustering of campuses by their funding and course phase shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from quadrangle.catalog import job
from quadrangle.functions.measures import SHARES
from quadrangle.operators.clustering import k_means
from quadrangle.plans.pilot.selection import compute_campus_mixes
from quadrangle.plans.study.inputs import DUE_MONTH
from quadrangle.sources.reports import report_export


@job
def campus_type_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    n_types: int = 4,
    due_month: int = DUE_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster campuses into types by their student mix, so that a pilot can cover each type.

    Each type's mean shares are saved as the ``campus_types`` report.
    """
    clustered = k_means(
        compute_campus_mixes(spark, data_dir, due_month), "unidade_mkt", SHARES, n_types
    )
    campuses = clustered.withColumnsRenamed(
        {"cluster": "campus_type", "distance": "centre_distance"}
    )
    mean_shares = (avg(share).alias(share) for share in SHARES)
    type_summary = campuses.groupBy("campus_type").agg(
        count("*").alias("n_campuses"), *mean_shares
    )
    report_export(type_summary, output_dir, "campus_types")
    return campuses.select("unidade_mkt", "campus_type", "centre_distance")
