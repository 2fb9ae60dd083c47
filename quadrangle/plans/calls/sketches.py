"""Approximate caller metrics that use fixed-size sketches to avoid shuffling caller identifiers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    trunc,
)

from quadrangle.catalog import job
from quadrangle.functions.dates import year_month
from quadrangle.operators.grouping import grouped_measures
from quadrangle.plans.study.summaries import filter_identified_calls
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.reports import report_export

QUEUE_MONTH = ["queue_name", "call_month"]
# Cube level names, indexed by Spark's grouping id.
LEVELS = ["queue_month", "queue", "month", "all"]
# A HyperLogLog sketch of 2^15 registers has a standard error of about 0.6%.
REGISTER_BITS = 15


def caller_sketches(calls: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of distinct callers per queue and month."""
    monthly_sketches = grouped_measures(
        filter_identified_calls(calls).withColumn(
            "call_month", trunc(col("started_at").cast("date"), "month")
        ),
        QUEUE_MONTH,
        n_rows=count("*"),
        callers=hll_sketch_agg("contact_identifier", REGISTER_BITS),
    )
    return monthly_sketches.withColumn("call_month", year_month(col("call_month")))


def estimate_distinct_callers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct callers at each level of the queue and month cube. A caller in several sketches counts once."""
    return (
        sketches.cube(*QUEUE_MONTH)
        .agg(
            get(lit(LEVELS), grouping_id().cast("int")).alias("level_name"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("callers")).alias("n_callers"),
        )
        .fillna("ALL", QUEUE_MONTH)
        .select("level_name", *QUEUE_MONTH, "n_rows", "n_callers")
    )


@job
def approx_distinct_callers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save a caller sketch per queue and month, and estimate distinct callers from the saved sketches."""
    sketches = caller_sketches(read_extract(spark, data_dir, "chamadas"))
    return estimate_distinct_callers(
        report_export(sketches, output_dir, "caller_sketches")
    )


@job
def approx_heavy_callers(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find heavy-hitter identifiers in each queue, such as placeholders and desk extensions.

    Every identifier with at least ``share`` of a queue's rows is reported, and none below ``share - tolerance``.
    Counts come from a frequent-items sketch, with an error of less than half the tolerance.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError(
            "the tolerance must be positive and below the share, and the share at most 1"
        )
    # A sketch that tracks m items has a maximum error of 3.5 / m of the row count.
    n_tracked = math.ceil(3.5 / (tolerance / 2))
    n_reported = math.ceil(1 / (share - tolerance))
    top_callers = grouped_measures(
        filter_identified_calls(read_extract(spark, data_dir, "chamadas")),
        ["queue_name"],
        frequent=expr(
            f"approx_top_k(contact_identifier, {n_reported}, {max(n_tracked, n_reported)})"
        ),
        queue_rows=count("*"),
    )
    return top_callers.select(
        "queue_name",
        inline("frequent").alias("contact_identifier", "est_calls"),
        "queue_rows",
    ).filter(col("est_calls") >= (share - tolerance / 2) * col("queue_rows"))
