"""A current-state mirror of the remote table and a history of its ceremony dates, built from successive polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from quadrangle.catalog import job
from quadrangle.operators.sliced import (
    SlicedWindow,
    max_before,
    min_after,
    sum_before,
    sum_overall,
)
from quadrangle.plans.remote.pages import parse_pages, polled_records
from quadrangle.session import resolve_output_folder
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.reports import report_export
from quadrangle.sources.schemas import CEREMONIES_SCHEMA, LOCAL_TIME
from quadrangle.sources.tables import Table

MIRRORED_COLUMNS = [name for name in CEREMONIES_SCHEMA.names if name != "sys_id"]
POLL_ORDER = ["fetched_at", "page_id"]

_OBSERVATION_TYPE = "struct<fetched_at: timestamp_ntz, page_id: bigint, value: string>"


def initialize_mirror(snapshot: DataFrame) -> DataFrame:
    """Build the initial mirror from a snapshot of the remote table.

    The mirror also stores each field's ``original`` value and latest observation. An observation is only replaced
    by a later one, so merges are idempotent and independent of how polls are ordered or batched.
    """
    return snapshot.select(
        *CEREMONIES_SCHEMA.names,
        lit("unchanged").alias("change_type"),
        lit(None).cast(LOCAL_TIME).alias("last_seen_at"),
        struct(*MIRRORED_COLUMNS).alias("original"),
        *(
            lit(None).cast(_OBSERVATION_TYPE).alias(f"{name}_seen")
            for name in MIRRORED_COLUMNS
        ),
    )


def merge_polls(mirror: Table, records: DataFrame) -> None:
    """Upsert polled records into the mirror, field by field. Only the polled records are rewritten."""

    def build_observation(name: str) -> Column:
        return when(
            col(name).isNotNull(), struct(*POLL_ORDER, col(name).alias("value"))
        )

    updates = records.groupBy("sys_id").agg(
        F.max("fetched_at").alias("polled_at"),
        *(
            F.max(build_observation(name)).alias(f"{name}_polled")
            for name in MIRRORED_COLUMNS
        ),
    )
    original = col("original")
    existing = mirror.read()
    change_type = when(original.isNull(), "inserted").when(
        original == struct(*MIRRORED_COLUMNS), "unchanged"
    )
    merged = (
        updates.join(existing, "sys_id", "left")
        .withColumns(
            {
                f"{name}_seen": greatest(f"{name}_seen", f"{name}_polled")
                for name in MIRRORED_COLUMNS
            }
        )
        .withColumns(
            {
                name: coalesce(f"{name}_seen.value", original[name])
                for name in MIRRORED_COLUMNS
            }
        )
        .withColumn("change_type", change_type.otherwise("updated"))
        .withColumn("last_seen_at", greatest("last_seen_at", "polled_at"))
    )
    mirror.upsert(merged.select(*existing.columns))


def build_date_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per record and run of consecutive polls with the same ceremony date."""
    date_col, one = "u_data_colacao_digital", lit(1)
    window = SlicedWindow(["sys_id"], POLL_ORDER)
    observations = window.scan(
        window.cut(
            records.filter(col(date_col).isNotNull()).select(
                "sys_id", *POLL_ORDER, date_col
            )
        ),
        previous=max_before(struct(*POLL_ORDER, date_col)),
        n_earlier=sum_before(one),
        n_overall=sum_overall(one),
    )
    versions = window.scan(
        observations.filter(~col("previous")[date_col].eqNullSafe(col(date_col))),
        n_older=sum_before(one),
        following=min_after(struct("n_earlier", "fetched_at")),
    )
    return versions.select(
        "sys_id",
        (col("n_older") + 1).cast("int").alias("version_no"),
        date_col,
        col("fetched_at").alias("valid_from"),
        col("following.fetched_at").alias("valid_to"),
        (coalesce("following.n_earlier", "n_overall") - col("n_earlier")).alias(
            "n_sightings"
        ),
    )


@job
def remote_mirror_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the polled pages into a persisted mirror of the remote table, avoiding a full reload."""
    mirror = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/remote_mirror",
        key=["sys_id"],
    )
    mirror.create(lambda: initialize_mirror(read_extract(spark, data_dir, "colacao")))
    merge_polls(
        mirror,
        polled_records(parse_pages(read_extract(spark, data_dir, "colacao_paginas"))),
    )
    return mirror.read().select(*CEREMONIES_SCHEMA.names, "change_type", "last_seen_at")


@job
def remote_record_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the version history of each remote record's ceremony date, with validity intervals."""
    records = polled_records(
        parse_pages(read_extract(spark, data_dir, "colacao_paginas"))
    )
    return report_export(
        build_date_history(records), output_dir, "remote_record_history"
    )
