"""Call workload metrics: consultant staffing per campus and repeat call rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lead,
    struct,
    trunc,
)

from quadrangle.catalog import job
from quadrangle.functions.dates import (
    interval_literal,
    to_micros,
    period_of,
    year_month,
)
from quadrangle.functions.numeric import round_for_comparison
from quadrangle.functions.text import clean_cpf
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import lookup
from quadrangle.operators.ranking import first_per_key
from quadrangle.operators.rows import evaluate_once
from quadrangle.sources.extracts import read_extract, read_extracts


def calls_by_cpf(calls: DataFrame, *columns: str) -> DataFrame:
    """Return calls with a start time and a cleaned taxpayer id (``cpf``), excluding placeholders and desk extensions."""
    cpf = evaluate_once(clean_cpf(col("contact_identifier"))).alias("cpf")
    return calls.select("call_id", "started_at", *columns, cpf).dropna(
        subset=["cpf", "started_at"]
    )


@job
def consultant_staffing_plan(
    spark: SparkSession, data_dir: str, *, monthly_talk_hours: float = 80
) -> DataFrame:
    """Calculate the number of consultants each campus needs in its month of peak talk time.

    Talk time for a caller enrolled at several campuses is split evenly among them to avoid double counting.
    """
    enrolments, calls = read_extracts(spark, data_dir, ["alunos", "chamadas"])
    campus_key = ["iunicodempresa"]
    student_campuses = (
        enrolments.select(*campus_key, clean_cpf(col("alucpf_weon")).alias("cpf"))
        .dropna()
        .distinct()
    )
    shares = lookup(
        student_campuses,
        grouped_measures(student_campuses, ["cpf"], share=1 / count("*")),
        ["cpf"],
    )
    talk_time = (
        calls_by_cpf(calls.filter(col("duration_s") > 0), "duration_s")
        .distinct()
        .groupBy("cpf", trunc(col("started_at").cast("date"), "month").alias("month"))
        .agg(F.sum("duration_s").alias("seconds"))
    )
    hours = F.sum(col("seconds") * col("share")) / timedelta(hours=1).total_seconds()
    monthly_totals = grouped_measures(
        lookup(shares, talk_time, ["cpf"], "inner"),
        [*campus_key, "month"],
        talk_hours=hours,
    )
    return first_per_key(
        monthly_totals,
        campus_key,
        [round_for_comparison(col("talk_hours")).desc(), "month"],
    ).select(
        *campus_key,
        year_month(col("month")).alias("busiest_month"),
        "talk_hours",
        ceil(round_for_comparison(col("talk_hours")) / monthly_talk_hours).alias(
            "n_consultants"
        ),
    )


@job
def repeat_call_rate(
    spark: SparkSession, data_dir: str, *, within_days: int = 7
) -> DataFrame:
    """Compute, per queue and month, how often the same caller calls again within ``within_days``.

    Calls are bucketed into periods of that length, so a repeat is either the next call in the same period or the
    first call in the next period.
    """
    max_gap = timedelta(days=within_days)
    sort_keys = ["started_at", "call_id"]
    partition_keys = ["cpf", "period"]
    calls = calls_by_cpf(read_extract(spark, data_dir, "chamadas"), "queue_name")
    calls = (
        calls.withColumn("period", period_of(col("started_at"), max_gap))
        .repartition(*partition_keys)
        .distinct()
    )
    call = struct(*sort_keys, "queue_name")
    first_calls = calls.groupBy(*partition_keys).agg(F.min(call).alias("opener"))
    calls = calls.join(
        first_calls.withColumn("period", col("period") - to_micros(max_gap)),
        partition_keys,
        "left",
    )
    next_call = lead(call).over(Window.partitionBy(*partition_keys).orderBy(*sort_keys))
    calls_with_next = calls.withColumn("following", coalesce(next_call, "opener"))
    is_repeated = col("following.started_at") < col("started_at") + interval_literal(
        max_gap
    )
    return grouped_measures(
        calls_with_next.withColumn("call_month", year_month(col("started_at"))),
        ["queue_name", "call_month"],
        n_calls=count("*"),
        n_repeated=count_if(is_repeated),
        n_repeated_in_queue=count_if(
            is_repeated & (col("following.queue_name") == col("queue_name"))
        ),
        repeat_share=count_if(is_repeated) / count("*"),
    )
