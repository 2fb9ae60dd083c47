"""Concurrent call metrics per queue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    date_add,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    struct,
)

from quadrangle.catalog import job
from quadrangle.functions.dates import epoch_micros, interval_literal, to_micros
from quadrangle.operators.joins import semi_join, anti_join
from quadrangle.operators.rows import union_all
from quadrangle.session import materialize, get_shuffle_partitions
from quadrangle.sources.extracts import read_extract

QUEUE_DAY = ["queue_name", "call_day"]
# Spark sorts fastest when the leading sort key has high cardinality.
QUEUE_HOUR = ["call_day", "hour", "queue_name"]
# Skew threshold: the maximum number of rows per queue and hour to process in a single task.
CROWDED_HOUR = 100_000

_SECOND = to_micros(timedelta(seconds=1))
_MINUTE = to_micros(timedelta(minutes=1))
_HOUR = to_micros(timedelta(hours=1))
_DAY = to_micros(timedelta(days=1))


def _part_bounds() -> tuple[Column, Column]:
    """Return a call part's start and end in microseconds since midnight, clamped to its day."""
    end = col("start") + col("duration_s").cast("long") * _SECOND
    return greatest("start", lit(0)), least(end, lit(_DAY))


def _parts(calls: DataFrame) -> DataFrame:
    """Split calls into daily parts, with one row for each part's start ``hour`` and, if different, its end hour.

    Calls are split at midnight, so concurrency starts at zero each day. ``start`` is the call's start offset in
    microseconds from the beginning of the part's day.
    """
    started_at = col("started_at")
    start = col("start")
    end = col("end")
    return (
        calls.withColumn("start", pmod(epoch_micros(started_at), lit(_DAY)))
        .withColumn("end", start + col("duration_s").cast("long") * _SECOND)
        .withColumn(
            "days_on", explode(sequence(lit(0), floor((end - 1) / _DAY).cast("int")))
        )
        .withColumn("call_day", date_add(started_at.cast("date"), "days_on"))
        .withColumn("start", start - col("days_on") * _DAY)
        .withColumn(
            "hour",
            explode(
                array_distinct(
                    array(*(floor(bound / _HOUR) for bound in _part_bounds()))
                )
            ),
        )
        .select(*QUEUE_HOUR, "call_id", "start", "duration_s")
    )


def _concurrency_changes(parts: DataFrame) -> DataFrame:
    """Explode call parts into start (+1) and end (-1) events, keeping those that fall in each row's hour."""
    start, end = _part_bounds()
    start_event = struct(start.alias("instant"), lit(1).alias("change"))
    end_event = struct(end.alias("instant"), lit(-1).alias("change"))
    return parts.select("*", inline(array(start_event, end_event))).filter(
        floor(col("instant") / _HOUR) == col("hour")
    )


def _changes_to_intervals(changes: DataFrame) -> DataFrame:
    """Convert each concurrency change to a zero-length interval."""
    # Total talk time is the sum of the end times minus the sum of the start times.
    talk_time = -col("change") * col("instant").cast("double")
    return changes.withColumns({"rise": col("change"), "talk": talk_time})


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive intervals into one interval per key.

    Each interval holds its net concurrency ``change``, its peak relative to its starting concurrency (``rise``),
    the first ``instant`` of that peak, and its contribution to ``talk`` time. On ties, call ends sort before starts.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("instant", "change")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    relative_peak = (
        F.sum("change").over(cumulative_window) - col("change") + col("rise")
    )
    # Pack (highest peak, earliest instant) into a single number, which aggregates much faster than a struct.
    packed_peak, base = F.max("peak"), lit(_DAY + 1)
    return (
        intervals.withColumn("peak", relative_peak * base - col("instant"))
        .groupBy(*keys)
        .agg(
            F.sum("change").alias("change"),
            call_function("div", packed_peak + pmod(-packed_peak, base), base).alias(
                "rise"
            ),
            pmod(-packed_peak, base).alias("instant"),
            F.sum("talk").alias("talk"),
        )
    )


def _ordinary_hours(parts: DataFrame) -> DataFrame:
    """Aggregate to one interval per hour, sharing one shuffle and sort between deduplication and the running sum."""
    # Each part becomes two events before the sort, which sizing partitions by shuffle bytes would not account for.
    repartitioned = parts.repartition(
        2 * get_shuffle_partitions(parts.sparkSession), *QUEUE_HOUR
    )
    dedup_window = Window.partitionBy(*QUEUE_HOUR).orderBy(
        "instant", "change", "call_id", "start", "duration_s"
    )
    is_first_copy = row_number().over(dedup_window) == rank().over(dedup_window)
    changes = (
        _concurrency_changes(repartitioned)
        .withColumn("is_first_copy", is_first_copy)
        .filter("is_first_copy")
    )
    return _merge_intervals(_changes_to_intervals(changes), QUEUE_HOUR)


def _aggregate_skewed_hours(parts: DataFrame) -> DataFrame:
    """Aggregate to one interval per minute, deduplicating and pre-aggregating across all tasks before sorting."""
    changes = (
        _concurrency_changes(parts.distinct())
        .groupBy(*QUEUE_DAY, "instant")
        .agg(F.sum("change").alias("change"))
    )
    minute = floor(col("instant") / _MINUTE)
    return _merge_intervals(
        _changes_to_intervals(changes).withColumn("minute", minute),
        [*QUEUE_DAY, "minute"],
    )


@job
def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queue's daily peak concurrency, when it was first reached, and the day's total talk time.

    Events are aggregated by hour and then by day, so even the busiest day is distributed across many tasks. Skewed
    hours that are too large for one task use a multi-stage aggregation instead.
    """
    calls = read_extract(spark, data_dir, "chamadas").filter(col("duration_s") > 0)
    peak_offset = col("instant")
    parts = _parts(
        calls.select("call_id", "queue_name", "started_at", "duration_s").dropna()
    )
    skewed_hours = materialize(
        parts.groupBy(*QUEUE_HOUR).count().filter(col("count") > CROWDED_HOUR)
    )
    if skewed_hours.isEmpty():
        intervals = _ordinary_hours(parts)
    else:
        unskewed_intervals = _ordinary_hours(anti_join(parts, skewed_hours, QUEUE_HOUR))
        intervals = union_all(
            [
                unskewed_intervals,
                _aggregate_skewed_hours(semi_join(parts, skewed_hours, QUEUE_HOUR)),
            ]
        )
    daily_peaks = _merge_intervals(intervals, QUEUE_DAY)
    return daily_peaks.select(
        *QUEUE_DAY,
        col("rise").alias("peak_calls"),
        (
            col("call_day").cast("timestamp_ntz")
            + peak_offset * interval_literal(timedelta(microseconds=1))
        ).alias("peak_at"),
        (col("talk") / _SECOND).alias("talk_seconds"),
    )
