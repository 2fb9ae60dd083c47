"""Apply changes to the graduation registry, in a file-based working copy or in its SQL database."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from quadrangle.catalog import job
from quadrangle.operators.joins import flag_matched, update_by_key, semi_join, anti_join
from quadrangle.operators.ranking import first_per_key
from quadrangle.operators.rows import all_not_null
from quadrangle.plans.graduation.candidates import (
    read_candidate_rows,
    conform_candidates,
    recode_courses,
)
from quadrangle.plans.graduation.changes import (
    awaiting_release,
    new_registrations,
    released_numbers,
    released_records,
    unregistered_candidates,
)
from quadrangle.session import materialize, resolve_output_folder, run_concurrently
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.reports import dated_snapshot
from quadrangle.sources.schemas import (
    CANDIDATE_EXTRACTS,
    CEREMONIES_SCHEMA,
    REGISTRY_SCHEMA,
)
from quadrangle.sources.tables import Table

RUN_DATE = date(2020, 7, 31)
REGISTRY_TABLE = "aluno"
RELEASES_SNAPSHOT = "ata_liberada_pda"
CORRECTABLE_COLUMNS = ("nome", "cpf", "datacolacao")


def get_or_create_registry(spark: SparkSession, data_dir: str, folder: str) -> Table:
    """Return the persistent working copy of the registry, creating it from the extract on first use."""
    registry = Table(spark, f"{folder}/cadastradas", REGISTRY_SCHEMA, key=["ra"])
    return registry.create(lambda: read_extract(spark, data_dir, "cadastradas"))


def release(registry: Table, registration_numbers: DataFrame) -> DataFrame:
    """Set ``ativo`` to 1 in all rows for the given registration numbers. The operation is idempotent.

    Only keys that still have an unreleased row are upserted. Their rows are returned with ``ativo_before``.
    """
    existing = registry.read()
    affected = semi_join(
        existing, awaiting_release(existing, registration_numbers), ["ra"]
    )
    return registry.upsert(
        affected.withColumn("ativo_before", col("ativo")).withColumn("ativo", lit(1))
    )


def _get_latest_versions(candidates: DataFrame) -> DataFrame:
    """Return the most recently listed version of each candidate eligible for registration."""
    date_columns = ("dataimportacao", "datacolacao")
    tie_breakers = [
        name
        for name in dict.fromkeys(["nome", "cpf", "ativo", *REGISTRY_SCHEMA.names])
        if name not in date_columns
    ]
    sort_order = [
        *map(desc_nulls_last, date_columns),
        *map(asc_nulls_last, tie_breakers),
    ]
    eligible = recode_courses(
        candidates.filter(all_not_null(["ra", "secretarioacademico"]))
    )
    return first_per_key(eligible.select(*REGISTRY_SCHEMA.names), ["ra"], sort_order)


@job
def registry_load(
    spark: SparkSession,
    data_dir: str,
    *,
    extracts: Sequence[str] = CANDIDATE_EXTRACTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Append new candidates to the working registry and return the registry with an ``is_new`` flag."""
    folder = resolve_output_folder(spark, output_dir)
    candidates = conform_candidates(read_candidate_rows(spark, data_dir, extracts))
    registry = get_or_create_registry(spark, data_dir, folder)
    return flag_matched(registry.read(), inserted, ["ra"], "is_new", null_safe=True)


@job
def registry_release(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Release registered students with a held ceremony in the remote table; return ``ativo`` before and after.

    The matched pairs of registry row and remote record are written to the daily audit snapshot.
    """
    folder = resolve_output_folder(spark, output_dir)
    remote = read_extract(spark, data_dir, "colacao", CEREMONIES_SCHEMA)
    registry = get_or_create_registry(spark, data_dir, folder)
    existing = registry.read()
    audit_snapshot = dated_snapshot(spark, folder, RELEASES_SNAPSHOT, run_date)
    changed, _ = run_concurrently(
        spark,
        [
            lambda: release(registry, released_numbers(existing, remote)),
            lambda: audit_snapshot.replace(released_records(existing, remote)),
        ],
    )
    unchanged = anti_join(registry.read(), changed, ["ra"]).withColumn(
        "ativo_before", col("ativo")
    )
    return changed.unionByName(unchanged).select(
        "ra", "codigoaluno", "cpf", "ativo_before", "ativo"
    )


@job
def registry_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    extracts: Sequence[str] = CANDIDATE_EXTRACTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert candidates into the working registry, updating names, taxpayer ids and dates but not release status."""
    latest = _get_latest_versions(read_candidate_rows(spark, data_dir, extracts))
    registry = get_or_create_registry(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    existing = registry.read()
    tracked_values = struct(*CORRECTABLE_COLUMNS)
    updated = (
        update_by_key(
            existing.withColumn("before", tracked_values),
            latest.select("ra", *CORRECTABLE_COLUMNS),
            ["ra"],
            skip_nulls=True,
        )
        .withColumn(
            "change_type",
            when(tracked_values == col("before"), "unchanged").otherwise("updated"),
        )
        .drop("before")
    )
    inserted = unregistered_candidates(latest, existing).withColumn(
        "change_type", lit("inserted")
    )
    return registry.replace(updated.unionByName(inserted)).select(
        "ra", *CORRECTABLE_COLUMNS, "ativo", "change_type"
    )
