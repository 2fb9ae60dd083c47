"""Daily call volume forecast per queue: recent level multiplied by weekday and day-of-month seasonal factors."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    datediff,
    dayofmonth,
    explode,
    least,
    lit,
    percentile,
    sequence,
    try_divide,
    weekday,
    when,
)

from quadrangle.catalog import job
from quadrangle.functions.numeric import sum_or_zero
from quadrangle.operators.grouping import grouped_measures
from quadrangle.plans.calls.concurrency import QUEUE_DAY
from quadrangle.session import materialize, resolve_output_folder
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.reports import report_export

BASELINE_WEEKS = 4
LEVEL_HALF_LIFE_DAYS = 21
# Cap training counts at this multiple of the queue's p90 daily volume, so a single outage cannot distort the fit.
SPIKE_FACTOR = 3
# Pseudocounts added to both observed and forecast calls to shrink each factor towards 1.
SHARED_FACTOR_PRIOR = 50
QUEUE_FACTOR_PRIOR = 1000


def _correction_factor(
    weight: Column, prior: float, window: WindowSpec | None = None
) -> Column:
    """Return the smoothed ratio of observed to forecast calls on training days, as an aggregate or over a window."""
    sums = (
        F.sum(when(col("days_ago") > 0, weight * col(name)))
        for name in ("seen_calls", "forecast_calls")
    )
    observed, forecast = (total.over(window) if window else total for total in sums)
    return coalesce(try_divide(observed + prior, forecast + prior), lit(1.0))


def _build_calendar(
    daily_calls: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build a date spine from each queue's first call to the horizon, with its training mean as the initial forecast."""
    day = col("call_day")
    last_day = cutoff + timedelta(days=horizon_days - 1)
    training_mean = avg(when(day < cutoff, col("seen_calls"))).over(
        Window.partitionBy("queue_name")
    )
    return (
        daily_calls.filter(day < cutoff)
        .groupBy("queue_name")
        .agg(
            F.min(day).alias("first_day"),
            percentile("actual_calls", 0.9).alias("busy_day"),
        )
        .withColumn("call_day", explode(sequence("first_day", lit(last_day))))
        .join(daily_calls, QUEUE_DAY, "left")
        .fillna({"actual_calls": 0})
        .withColumn("seen_calls", least("actual_calls", col("busy_day") * SPIKE_FACTOR))
        .withColumns({"weekday": weekday(day), "day_of_month": dayofmonth(day)})
        .withColumns(
            {"days_ago": datediff(lit(cutoff), day), "forecast_calls": training_mean}
        )
    )


def forecast_days(daily_calls: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return the forecast and same-weekday baseline from ``cutoff`` onwards, trained only on earlier days.

    The initial forecast is scaled by four factors: weekday and day of month across all queues, then each queue's
    recent level and weekday seasonality. The input has one row per queue and day, so the row count per queue is
    bounded by the date range regardless of call volume.
    """
    forecast = col("forecast_calls")
    days_ago = col("days_ago")
    uniform_weight = lit(1.0)
    days = _build_calendar(daily_calls, cutoff, horizon_days)
    for period in ("weekday", "day_of_month"):
        # The factor table has at most 31 rows, so it is safe to broadcast.
        factors = days.groupBy(period).agg(
            _correction_factor(uniform_weight, SHARED_FACTOR_PRIOR).alias("factor")
        )
        days = days.join(broadcast(factors), period)
        days = days.withColumn("forecast_calls", forecast * col("factor")).drop(
            "factor"
        )

    queue_window = Window.partitionBy("queue_name")
    weekday_window = Window.partitionBy("queue_name", "weekday")
    recency_weight = F.pow(0.5, days_ago / LEVEL_HALF_LIFE_DAYS)
    recent_calls = when(
        days_ago.between(1, 7 * BASELINE_WEEKS), col("actual_calls")
    ).otherwise(0)
    return (
        days.withColumn(
            "forecast_calls",
            forecast * _correction_factor(recency_weight, 0, queue_window),
        )
        .withColumn(
            "forecast_calls",
            forecast
            * _correction_factor(recency_weight, QUEUE_FACTOR_PRIOR, weekday_window),
        )
        .withColumn(
            "baseline_calls", F.sum(recent_calls).over(weekday_window) / BASELINE_WEEKS
        )
        .filter(days_ago <= 0)
        .select(*QUEUE_DAY, "actual_calls", "forecast_calls", "baseline_calls")
    )


@job
def call_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2020, 7, 4),
    horizon_days: int = 28,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each queue's daily call volume from the cutoff date for staffing, alongside the actual volume.

    The ``call_forecast_quality`` report compares the forecast's total absolute error with that of a simple
    baseline: the mean of the same weekday over the last four weeks.
    """
    calls = read_extract(spark, data_dir, "chamadas").withColumn(
        "call_day", col("started_at").cast("date")
    )
    daily_calls = materialize(
        grouped_measures(calls, QUEUE_DAY, actual_calls=count_distinct("call_id"))
    )
    folder = resolve_output_folder(spark, output_dir)
    forecast = report_export(
        forecast_days(daily_calls, cutoff, horizon_days), folder, "call_forecast"
    )
    errors = (
        sum_or_zero(F.abs(col(f"{method}_calls") - col("actual_calls"))).alias(
            f"{method}_error"
        )
        for method in ("forecast", "baseline")
    )
    quality = forecast.agg(sum_or_zero("actual_calls").alias("actual_calls"), *errors)
    report_export(quality, folder, "call_forecast_quality")
    return forecast.drop("baseline_calls")
