"""Streaming billing jobs: current payment statuses and follow-up calls after an unpaid bill."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from quadrangle.catalog import job
from quadrangle.functions.billing import financial_status, instalment_columns
from quadrangle.functions.dates import interval_literal, to_micros, period_of
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import (
    lookup,
    semi_join,
    many_to_many_join,
    hint_shuffle_join,
)
from quadrangle.operators.rows import all_not_null, union_all
from quadrangle.plans.billing.arrears import select_instalments
from quadrangle.plans.study.summaries import filter_identified_calls
from quadrangle.session import materialize, resolve_output_folder, run_concurrently
from quadrangle.sources.extracts import read_extract, stream_extract
from quadrangle.sources.schemas import BIGINT, ENROLMENT_KEY, LOCAL_TIME, build_schema
from quadrangle.sources.tables import Table
from quadrangle.streaming.calls import create_call_ledger, stream_valid_calls
from quadrangle.streaming.ledger import Ledger, collect_days
from quadrangle.streaming.runtime import FILES_PER_BATCH, run_stream

# A notice is the arrival of one or more unpaid billing lines for an enrolment.
NOTICES_SCHEMA = build_schema(alucod=BIGINT, espcod=BIGINT, notice_at=LOCAL_TIME)
FOLLOW_UPS_SCHEMA = build_schema(*NOTICES_SCHEMA, call_id=BIGINT, started_at=LOCAL_TIME)


@job
def stream_billing_status(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain instalment counts, unpaid amount and payment status per enrolment and due month."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/billing_status"
    key = [*ENROLMENT_KEY, "mes_venc"]
    statuses = grouped_measures(
        stream_extract(spark, data_dir, "sit_financeira", files_per_batch).withColumns(
            instalment_columns()
        ),
        key,
        mens_total=F.sum("valid"),
        mens_adimplente=F.sum("paid"),
        unpaid_amount=F.sum("unpaid_amount"),
        sit_fin=financial_status(F.sum("paid"), F.sum("valid")),
    )
    status_table = Table(spark, f"{job_dir}/statuses", statuses.schema, key=key).hold()
    run_stream(statuses, job_dir, status_table.upsert, every)
    return status_table.read()


def join_follow_up_calls(
    notices: DataFrame, calls: DataFrame, callers: DataFrame, window: timedelta
) -> DataFrame:
    """Join each notice to calls from its enrolment's contact identifiers in ``[notice_at, notice_at + window)``.

    The range join uses time buckets of length ``window``, so a notice is compared only with its own bucket and the next.
    The join scans each side more than once, so both are materialized first, with calls filtered to candidate matches.
    """
    notice_at = col("notice_at")
    started_at = col("started_at")
    period = col("period")
    join_key = ["contact_identifier", "period"]
    contact_notices = lookup(notices, callers, ENROLMENT_KEY, "inner").withColumn(
        "period", period_of(notice_at, window)
    )
    bucketed_notices = hint_shuffle_join(
        materialize(contact_notices).withColumn(
            "period", explode(array(period, period + to_micros(window)))
        )
    )
    candidate_calls = semi_join(
        calls.withColumn("period", period_of(started_at, window)),
        bucketed_notices,
        join_key,
    )
    pairs = many_to_many_join(
        materialize(candidate_calls.select(*join_key, "call_id", "started_at")),
        bucketed_notices,
        join_key,
    )
    return pairs.filter(
        (started_at >= notice_at) & (started_at < notice_at + interval_literal(window))
    ).select(*FOLLOW_UPS_SCHEMA.names)


@job
def stream_calls_after_arrears(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally join the billing and call streams to find calls that students make soon after an unpaid bill.

    Either side can arrive first, and arbitrarily late. A stream-stream join would need unbounded state for both
    streams, so each is stored in a ledger instead, and a batch reads only the day partitions that it can match.
    """
    if within_days < 1:
        raise ValueError(
            f"calls must be awaited for at least a day, not for {within_days}"
        )
    window = timedelta(days=within_days)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/calls_after_arrears/within-{within_days}-days"
    enrolments = read_extract(spark, data_dir, "alunos").withColumnRenamed(
        "alucpf_weon", "contact_identifier"
    )
    callers = materialize(
        filter_identified_calls(enrolments)
        .select(*ENROLMENT_KEY, "contact_identifier")
        .distinct()
    )

    unpaid = select_instalments(
        stream_extract(spark, data_dir, "sit_financeira", files_per_batch)
    ).filter(col("unpaid") == 1)
    notices = unpaid.select(*ENROLMENT_KEY, col("loaded_at").alias("notice_at"))
    calls = stream_valid_calls(spark, data_dir, files_per_batch).drop("duration_s")
    notice_ledger = Ledger(
        spark, f"{job_dir}/notices", NOTICES_SCHEMA, NOTICES_SCHEMA.names, "notice_at"
    )
    call_ledger = create_call_ledger(f"{job_dir}/calls", calls, "started_at")
    follow_up_table = Table(spark, f"{job_dir}/follow_ups", FOLLOW_UPS_SCHEMA).hold()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if label in follow_up_table.labels():
            return
        has_history = notice_ledger.exists()
        # A ledger with history scans its input twice, and every scan of the batch reads both sources in full.
        # Once the batch is materialized, the id filters let each ledger skip the other source's files.
        input_df = materialize(batch_df) if has_history else batch_df
        new_notices, new_calls = run_concurrently(
            spark,
            [
                lambda: notice_ledger.admit(
                    input_df.filter(all_not_null(NOTICES_SCHEMA.names)), label
                ),
                lambda: call_ledger.admit(
                    input_df.filter(all_not_null(["contact_identifier", "started_at"])),
                    label,
                ),
            ],
        )
        candidate_calls = call_ledger.on(
            collect_days(new_notices, "notice_at", range(within_days + 1))
        )
        join_inputs = [(new_notices, candidate_calls)]
        if has_history:
            existing_notices = notice_ledger.on(
                collect_days(new_calls, "started_at", range(-within_days, 1)),
                without=label,
            )
            join_inputs.append((existing_notices, new_calls))
        follow_up_table.append(
            union_all(
                join_follow_up_calls(*pair, callers, window) for pair in join_inputs
            ),
            label,
        )

    run_stream(union_all([notices, calls]), job_dir, process_batch, every)
    return follow_up_table.read()
