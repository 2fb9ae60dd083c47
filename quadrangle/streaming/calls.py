"""Streaming jobs that ingest calls and aggregate them by caller and by campus."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide, when

from quadrangle.catalog import job
from quadrangle.functions.dates import interval_literal
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import lookup, semi_join
from quadrangle.operators.rows import union_all
from quadrangle.plans.study.summaries import filter_identified_calls
from quadrangle.session import materialize, resolve_output_folder, run_concurrently
from quadrangle.sources.extracts import read_extract, stream_extract
from quadrangle.sources.schemas import BIGINT, DATE, DOUBLE, build_schema
from quadrangle.sources.tables import Table
from quadrangle.streaming.ledger import Ledger
from quadrangle.streaming.runtime import FILES_PER_BATCH, run_stream

LATENESS_THRESHOLD = timedelta(hours=24)
CAMPUS_DAYS_SCHEMA = build_schema(
    iunicodempresa=BIGINT,
    call_day=DATE,
    n_calls=BIGINT,
    n_callers=BIGINT,
    calls_per_student=DOUBLE,
)


def stream_valid_calls(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Return the stream of calls that have both a contact identifier and a start time."""
    calls = filter_identified_calls(
        stream_extract(spark, data_dir, "chamadas", files_per_batch)
    )
    return calls.filter(col("started_at").isNotNull()).drop("queue_name", "note")


def create_call_ledger(
    path: str, calls: DataFrame, partition_col: str = "loaded_at"
) -> Ledger:
    """Create a ledger with the given stream's schema that deduplicates on ``call_id``."""
    return Ledger(
        calls.sparkSession,
        path,
        calls.schema,
        ["call_id"],
        partition_col,
        arrival="loaded_at",
    )


@job
def stream_call_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest deduplicated calls partitioned by day, quarantining those with no start time or a negative duration."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/call_landing"
    started_at = col("started_at")
    quarantine_reason = when(started_at.isNull(), "missing_start").when(
        col("duration_s") < 0, "negative_duration"
    )
    calls = (
        stream_extract(spark, data_dir, "chamadas", files_per_batch)
        .drop("note")
        .withColumn("call_day", started_at.cast("date"))
        .withColumn(
            "is_late",
            col("loaded_at") > started_at + interval_literal(LATENESS_THRESHOLD),
        )
        .withColumn("reason", quarantine_reason)
    )
    call_ledger = create_call_ledger(
        f"{job_dir}/calls", calls.drop("reason"), "call_day"
    )
    quarantine_ledger = create_call_ledger(
        f"{job_dir}/quarantine", calls.drop("call_day", "is_late")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_calls = batch_df.filter(col("reason").isNull())
        invalid_calls = batch_df.filter(col("reason").isNotNull())
        run_concurrently(
            spark,
            [
                lambda: call_ledger.admit(valid_calls, label),
                lambda: quarantine_ledger.admit(invalid_calls, label),
            ],
        )

    run_stream(calls, job_dir, process_batch, every)
    return call_ledger.read().drop("loaded_at")


@job
def stream_calls_per_contact(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each caller's call count and first and last call times.

    Each batch upserts its callers' running totals rather than increments, so replaying a batch is idempotent.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/calls_per_contact"
    caller_stats = grouped_measures(
        filter_identified_calls(
            stream_extract(spark, data_dir, "chamadas", files_per_batch)
        ),
        ["contact_identifier"],
        qtd_chamadas=count("*"),
        first_call_at=F.min("started_at"),
        last_call_at=F.max("started_at"),
    )
    caller_table = Table(
        spark, f"{job_dir}/callers", caller_stats.schema, key=["contact_identifier"]
    ).hold()
    run_stream(caller_stats, job_dir, caller_table.upsert, every)
    return caller_table.read()


def _caller_campuses(enrolments: DataFrame) -> DataFrame:
    """Return distinct (contact identifier, campus) pairs with each campus's student count."""
    student_counts = grouped_measures(
        enrolments, ["iunicodempresa"], n_students=count_distinct("alucod")
    )
    callers = (
        enrolments.select(
            col("alucpf_weon").alias("contact_identifier"), "iunicodempresa"
        )
        .dropna()
        .distinct()
    )
    return lookup(callers, student_counts, ["iunicodempresa"])


def _aggregate_counts(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    sum_exprs = {name: F.sum(name) for name in ("n_calls", "n_callers")}
    return grouped_measures(counts, key, **sum_exprs, n_students=F.max("n_students"))


@job
def stream_campus_daily_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each campus's daily call count, distinct caller count and calls per student.

    Each batch adds its new calls and new (caller, day) pairs to the stored totals. Both are deduplicated against
    their own ledger, so a late call never forces its day to be recounted.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/campus_daily_calls"
    campuses = materialize(_caller_campuses(read_extract(spark, data_dir, "alunos")))
    calls = stream_valid_calls(spark, data_dir, files_per_batch).select(
        "call_id",
        "contact_identifier",
        col("started_at").cast("date").alias("call_day"),
        "loaded_at",
    )
    caller_day_key = ["contact_identifier", "call_day"]
    call_ledger = create_call_ledger(f"{job_dir}/calls", calls)
    caller_ledger = Ledger(
        spark,
        f"{job_dir}/callers",
        calls.select(*caller_day_key).schema,
        caller_day_key,
        "call_day",
    )
    daily_table = Table(
        spark, f"{job_dir}/days", CAMPUS_DAYS_SCHEMA, key=["iunicodempresa", "call_day"]
    ).hold()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if label in daily_table.labels():
            return
        new_calls = call_ledger.admit(batch_df, label)
        new_callers = caller_ledger.admit(new_calls, label).withColumn(
            "n_callers", lit(1)
        )
        increments = union_all(
            [
                new_calls.groupBy(*caller_day_key).agg(count("*").alias("n_calls")),
                new_callers,
            ]
        )
        increments = materialize(
            _aggregate_counts(
                lookup(increments, campuses, ["contact_identifier"], "inner"),
                daily_table.key,
            )
        )
        totals = _aggregate_counts(
            union_all(
                [increments, semi_join(daily_table.read(), increments, daily_table.key)]
            ),
            daily_table.key,
        )
        daily_table.upsert(
            totals.withColumn("calls_per_student", try_divide("n_calls", "n_students")),
            label,
        )

    run_stream(calls, job_dir, process_batch, every)
    return daily_table.read()
