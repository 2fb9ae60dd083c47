"""Streaming jobs that register candidates and release graduates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quadrangle.catalog import job
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import lookup, semi_join, many_to_many_join
from quadrangle.operators.rows import union_all
from quadrangle.plans.graduation.candidates import recode_courses
from quadrangle.plans.graduation.changes import held_ceremonies, new_registrations
from quadrangle.plans.graduation.registry import release, get_or_create_registry
from quadrangle.plans.remote.pages import parse_pages
from quadrangle.session import materialize, resolve_output_folder
from quadrangle.sources.extracts import stream_extract
from quadrangle.sources.schemas import (
    BIGINT,
    CANDIDATE_EXTRACTS,
    CANDIDATES_SCHEMA,
    LOCAL_TIME,
    REGISTRY_SCHEMA,
    TEXT,
    build_schema,
)
from quadrangle.sources.tables import Table
from quadrangle.streaming.ledger import Ledger
from quadrangle.streaming.runtime import FILES_PER_BATCH, run_stream

# The earliest time a ceremony was observed for each taxpayer id and remote record.
EVIDENCE_SCHEMA = build_schema(cpf=TEXT, sys_id=TEXT, seen_at=LOCAL_TIME)
RELEASES_SCHEMA = build_schema(ra=TEXT, released_at=LOCAL_TIME, n_records=BIGINT)


@job
def stream_candidate_registration(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append new candidates to the working registry as their files arrive, and return all appended rows.

    A candidate is new if its registration number was not in the registry when the stream first started. All distinct
    rows for a new number are therefore registered, as in a single batch load, whichever micro-batches they arrive in.
    """
    output_root = resolve_output_folder(spark, output_dir)
    job_dir = f"{output_root}/candidate_registration"
    registry = get_or_create_registry(spark, data_dir, output_root).hold()
    initial_keys = (
        Table(spark, f"{job_dir}/numbers_at_start")
        .create(lambda: registry.read().select("ra"))
        .read()
    )
    ledger = Ledger(
        spark,
        f"{job_dir}/candidates",
        CANDIDATES_SCHEMA,
        CANDIDATES_SCHEMA.names,
        "dataimportacao",
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_candidates = ledger.admit(new_registrations(batch_df, initial_keys), label)
        registry.append(
            recode_courses(new_candidates).select(*REGISTRY_SCHEMA.names),
            f"candidate_registration-{label}",
        )

    extracts = (
        stream_extract(spark, data_dir, name, files_per_batch)
        for name in CANDIDATE_EXTRACTS
    )
    run_stream(
        union_all(df.select(*CANDIDATES_SCHEMA.names) for df in extracts),
        job_dir,
        process_batch,
        every,
    )
    return recode_courses(ledger.read()).select(*REGISTRY_SCHEMA.names)


def _find_evidence_updates(observations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the earliest observation per ``(cpf, sys_id)`` where it is new or predates the stored evidence."""
    key = ["cpf", "sys_id"]
    earliest = observations.groupBy(*key).agg(F.min("seen_at").alias("seen_at"))
    joined = lookup(
        earliest, evidence.withColumnRenamed("seen_at", "known_at"), key, null_safe=True
    )
    return joined.filter(
        col("known_at").isNull() | (col("seen_at") < col("known_at"))
    ).drop("known_at")


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return semi_join(df, df.groupBy(key).count().filter(col("count") > 1), [key])


def aggregate_evidence(registrations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the earliest evidence time and distinct record count per ``ra``, given distinct ``(ra, cpf)`` pairs.

    Evidence is pre-aggregated by taxpayer id to avoid join fan-out when many registrations and records share one. This
    overcounts a record only if both it and the registration have multiple taxpayer ids, and the excess is subtracted.
    """
    evidence_by_cpf = evidence.groupBy("cpf").agg(
        F.min("seen_at").alias("seen_at"), count("*").alias("n")
    )
    totals = lookup(registrations, evidence_by_cpf, ["cpf"], "inner", null_safe=True)
    multi_cpf_registrations = _filter_duplicate_keys(registrations, "ra")
    multi_cpf_records = _filter_duplicate_keys(evidence, "sys_id")
    multi_cpf_matches = many_to_many_join(
        multi_cpf_registrations, multi_cpf_records, ["cpf"], null_safe=True
    )
    corrections = multi_cpf_matches.groupBy("ra", "sys_id").agg(
        (1 - count("*")).alias("n")
    )
    return grouped_measures(
        union_all([totals, corrections]),
        ["ra"],
        released_at=F.min("seen_at"),
        n_records=F.sum("n"),
    )


@job
def stream_registry_release(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Release registrations as their ceremonies appear in polled pages, and return the release audit table.

    Invalid pages are skipped, and clearing a ceremony date later does not revert a release.
    """
    output_root = resolve_output_folder(spark, output_dir)
    job_dir = f"{output_root}/registry_release"
    registry = get_or_create_registry(spark, data_dir, output_root).hold()
    evidence_table = Table(
        spark, f"{job_dir}/evidence", EVIDENCE_SCHEMA, key=["cpf", "sys_id"]
    ).hold()
    release_table = Table(
        spark, f"{job_dir}/releases", RELEASES_SCHEMA, key=["ra"]
    ).hold()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        observations = materialize(batch_df)
        evidence_table.upsert(
            _find_evidence_updates(observations, evidence_table.read()), label
        )
        registrations = registry.read().select("ra", "cpf")
        affected_registrations = semi_join(
            registrations, observations, ["cpf"], null_safe=True
        )
        registrations = materialize(
            semi_join(registrations, affected_registrations, ["ra"]).distinct()
        )
        matched_evidence = materialize(
            semi_join(evidence_table.read(), registrations, ["cpf"], null_safe=True)
        )
        release(
            registry,
            release_table.upsert(
                aggregate_evidence(registrations, matched_evidence), label
            ),
        )

    records = parse_pages(
        stream_extract(spark, data_dir, "colacao_paginas", files_per_batch)
    ).dropna(subset="sys_id")
    ceremonies = (
        held_ceremonies(records)
        .select("u_cpf", "sys_id", "fetched_at")
        .toDF(*EVIDENCE_SCHEMA.names)
    )
    run_stream(ceremonies, job_dir, process_batch, every)
    return release_table.read().join(
        grouped_measures(registry.read(), ["ra"], ativo=F.min("ativo")), "ra"
    )
