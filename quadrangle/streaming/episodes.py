"""Sessionization of each caller's calls into episodes separated by an inactivity gap.

Spark's session windows require a watermark, which would drop late calls, and process all of a caller's calls in one
task. Instead, each batch is pre-aggregated by caller and gap-sized time bucket, since calls in the same bucket always
belong to the same episode. This limits skew: even the busiest caller has at most one row per bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, lit

from quadrangle.catalog import job
from quadrangle.functions.dates import interval_literal, to_micros, period_of
from quadrangle.operators.joins import semi_join
from quadrangle.session import resolve_output_folder
from quadrangle.sources.schemas import BIGINT, LOCAL_TIME, TEXT, build_schema
from quadrangle.sources.tables import Table
from quadrangle.streaming.calls import create_call_ledger, stream_valid_calls
from quadrangle.streaming.ledger import to_numeric_time
from quadrangle.streaming.runtime import FILES_PER_BATCH, run_stream

CALLER_COLUMN = "contact_identifier"
EPISODES_SCHEMA = build_schema(
    contact_identifier=TEXT,
    first_call_at=LOCAL_TIME,
    last_call_at=LOCAL_TIME,
    n_calls=BIGINT,
    talk_seconds=BIGINT,
)


def _merge_episodes(segments: DataFrame, group_key: Column) -> DataFrame:
    return (
        segments.withColumn("together", group_key)
        .groupBy(CALLER_COLUMN, "together")
        .agg(
            F.min("first_call_at").alias("first_call_at"),
            F.max("last_call_at").alias("last_call_at"),
            F.sum("n_calls").alias("n_calls"),
            F.sum("talk_seconds").alias("talk_seconds"),
            bool_or("is_new").alias("is_new"),
        )
        .drop("together")
    )


def extend_episodes(
    episodes: DataFrame, calls: DataFrame, gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Merge new calls into episodes, returning the new or updated episodes and the existing ones they supersede."""
    talk_seconds = greatest("duration_s", lit(0))
    is_new = col("is_new")
    call_segments = calls.select(
        CALLER_COLUMN, "started_at", "started_at", lit(1), talk_seconds
    ).toDF(*EPISODES_SCHEMA.names)
    bucket_segments = _merge_episodes(
        call_segments.withColumn("is_new", lit(True)),
        period_of(col("first_call_at"), gap),
    )

    caller_window = Window.partitionBy(CALLER_COLUMN).orderBy("first_call_at")
    max_prior_end = F.max("last_call_at").over(
        caller_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = bucket_segments.unionByName(
        episodes.withColumn("is_new", lit(False))
    ).withColumn(
        "opens",
        max_prior_end.isNull()
        | (col("first_call_at") > max_prior_end + interval_literal(gap)),
    )
    updated = (
        _merge_episodes(segments, count_if("opens").over(caller_window))
        .filter(is_new)
        .drop("is_new")
    )
    return updated, segments.filter(~is_new & ~col("opens"))


@job
def stream_call_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_hours: float = 24,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally sessionize each caller's calls into episodes to identify issues that required repeated calls."""
    gap = timedelta(hours=gap_hours)
    if gap <= timedelta(0):
        raise ValueError(
            f"the gap between episodes must be positive, not {gap_hours} hours"
        )
    job_dir = f"{resolve_output_folder(spark, output_dir)}/call_episodes/gap-{gap_hours:g}-hours"
    calls = stream_valid_calls(spark, data_dir, files_per_batch)
    ledger = create_call_ledger(f"{job_dir}/calls", calls)
    table_schema = build_schema(*EPISODES_SCHEMA, ended=BIGINT)
    episode_table = Table(
        spark, f"{job_dir}/episodes", table_schema, key=[CALLER_COLUMN, "first_call_at"]
    ).hold()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if label in episode_table.labels():
            return
        new_calls = ledger.admit(batch_df, label)
        cutoff_micros = new_calls.agg(
            F.min(to_numeric_time("started_at")) - to_micros(gap)
        ).first()[0]
        candidate_episodes = (
            episode_table.read().filter(col("ended") >= cutoff_micros).drop("ended")
        )
        updated, superseded = extend_episodes(
            semi_join(candidate_episodes, new_calls, [CALLER_COLUMN]), new_calls, gap
        )
        updated = updated.withColumn("ended", to_numeric_time("last_call_at"))
        episode_table.upsert(
            updated, label, deleting=superseded if episode_table.exists() else None
        )

    run_stream(calls, job_dir, process_batch, every)
    return episode_table.read().drop("ended")
