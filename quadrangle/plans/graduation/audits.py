"""Read-only audit reports on graduation progress and on records the sync would mishandle or miss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, lit, when

from quadrangle.catalog import job
from quadrangle.functions.numeric import sum_or_zero
from quadrangle.functions.text import is_filled
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import flag_matched, indicator_join, lookup, anti_join
from quadrangle.operators.rows import all_not_null
from quadrangle.plans.graduation.candidates import read_candidate_rows
from quadrangle.plans.graduation.changes import (
    CPF_JOIN_KEYS,
    REMOTE_NUMBER_JOIN_KEYS,
    CEREMONY_DATE,
    held_ceremonies,
    is_valid_ceremony_record,
    unregistered_candidates,
)
from quadrangle.plans.graduation.registry import RUN_DATE
from quadrangle.session import materialize
from quadrangle.sources.extracts import read_extract, read_extracts
from quadrangle.sources.reports import report_export
from quadrangle.sources.schemas import CEREMONIES_SCHEMA


@job
def candidate_remote_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join candidates and remote records, with ``merge_side`` indicating the source of each row."""
    candidates = materialize(
        read_candidate_rows(spark, data_dir)
        .distinct()
        .select("ra", "mat_sn", "cpf", "sistema")
    )
    return indicator_join(
        candidates,
        read_extract(spark, data_dir, "colacao", CEREMONIES_SCHEMA),
        REMOTE_NUMBER_JOIN_KEYS,
    )


@job
def missing_secretary_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List the campuses where a missing academic secretary blocks the registration of new candidates.

    The blocked candidates are exported to the ``blocked_candidates`` table.
    """
    registry = read_extract(spark, data_dir, "cadastradas")
    new_candidates = unregistered_candidates(
        read_candidate_rows(spark, data_dir), registry
    ).distinct()
    is_blocked = col("secretarioacademico").isNull()
    report_export(new_candidates.filter(is_blocked), output_dir, "blocked_candidates")
    return (
        new_candidates.groupBy("codempresa")
        .agg(
            count("*").alias("n_new"),
            count_if(is_blocked).alias("n_blocked"),
            F.min(when(is_blocked, col("datacolacao"))).alias("first_ceremony"),
        )
        .filter(col("n_blocked") > 0)
    )


@job
def unsafe_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag registrations that would be released without a valid taxpayer id and date, or with a shared ``ra``.

    Both sides are aggregated before the join and their counts multiplied, because the missing ids this audit
    looks for would cause a row explosion in a row-level join.
    """
    registry, remote = read_extracts(spark, data_dir, ["cadastradas", "colacao"])
    count_exprs = [
        count("*").alias("held"),
        count_if(is_valid_ceremony_record()).alias("sound"),
    ]
    ceremony_counts = held_ceremonies(remote).groupBy("u_cpf").agg(*count_exprs)
    match_counts = grouped_measures(
        lookup(
            registry.groupBy("ra", "cpf").count(),
            ceremony_counts,
            CPF_JOIN_KEYS,
            null_safe=True,
        ),
        ["ra"],
        n_pairs=sum_or_zero(col("count") * col("held")),
        n_sound=sum_or_zero(col("count") * col("sound")),
        n_cpfs=count("*"),
    )
    concern = when(col("n_sound") == 0, "no_sound_match").when(
        col("n_cpfs") > 1, "shared_ra"
    )
    return match_counts.withColumn("concern", concern).filter(
        (col("n_pairs") > 0) & col("concern").isNotNull()
    )


@job
def graduation_funnel_by_campus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered, uploaded, graduated and released candidates per campus and source system."""
    registry, remote = read_extracts(spark, data_dir, ["cadastradas", "colacao"])
    group_keys = ["codempresa", "sistema"]
    # For both aggregates, the flag is null after the left join if and only if there was no match.
    ceremonies = grouped_measures(
        remote, ["u_ra"], held=bool_or(is_filled(col(CEREMONY_DATE)))
    )
    registrations = grouped_measures(
        registry, ["ra"], released=bool_or(col("ativo").eqNullSafe(1))
    )
    candidates = lookup(
        read_candidate_rows(spark, data_dir), ceremonies, REMOTE_NUMBER_JOIN_KEYS
    )
    is_registered = col("released").isNotNull()
    ceremony_held = col("held")
    return (
        grouped_measures(candidates, [*group_keys, "ra"], held=bool_or(ceremony_held))
        .join(registrations, "ra", "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_candidates"),
            count_if(is_registered).alias("n_registered"),
            count_if(is_registered & ceremony_held.isNotNull()).alias("n_uploaded"),
            count_if(is_registered & ceremony_held).alias("n_held"),
            count_if(ceremony_held & col("released")).alias("n_released"),
        )
    )


@job
def remote_upload_backlog(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """List previously registered candidates who are missing from the remote service.

    The daily upload only includes that day's registrations, so these are never retried. ``cpf_in_remote``
    indicates that the service may have the student under a different registration number.
    """
    registry, remote = read_extracts(spark, data_dir, ["cadastradas", "colacao"])
    id_columns = ["ra", "mat_sn"]
    missing = anti_join(
        read_candidate_rows(spark, data_dir).filter(all_not_null(id_columns)),
        remote,
        REMOTE_NUMBER_JOIN_KEYS,
    )
    backlog = (
        flag_matched(
            missing,
            remote.filter(is_filled(col("u_cpf"))),
            CPF_JOIN_KEYS,
            "cpf_in_remote",
        )
        .groupBy(*id_columns)
        .agg(bool_or("cpf_in_remote").alias("cpf_in_remote"))
    )
    registrations = grouped_measures(
        registry, ["ra"], registered_on=F.min("dataimportacao")
    )
    return lookup(backlog, registrations, ["ra"], "inner").select(
        *id_columns,
        "registered_on",
        datediff(lit(run_date), "registered_on").alias("days_waiting"),
        "cpf_in_remote",
    )


@job
def registry_stale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unreleased registrations of students who are no longer candidates.

    The sync deletes these students from the remote service but never from the registry. ``cpf_still_listed``
    indicates that the student may be a candidate under a different registration number.
    """
    candidates = read_candidate_rows(spark, data_dir)
    unmatched = anti_join(
        read_extract(spark, data_dir, "cadastradas"), candidates, ["ra"]
    )
    entries = grouped_measures(
        flag_matched(
            unmatched,
            candidates.filter(is_filled(col("cpf"))),
            ["cpf"],
            "cpf_still_listed",
        ),
        ["ra"],
        registered_on=F.min("dataimportacao"),
        cpf_still_listed=bool_or("cpf_still_listed"),
        n_released=count_if(col("ativo") == 1),
    )
    return entries.filter(col("n_released") == 0).drop("n_released")
