"""Standalone jobs to purge the remote records of former candidates and restore records deleted in error."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from quadrangle.catalog import job
from quadrangle.operators.joins import flag_matched, semi_join, anti_join
from quadrangle.operators.ranking import first_per_key
from quadrangle.plans.graduation.candidates import read_candidate_rows
from quadrangle.plans.graduation.changes import orphan_records
from quadrangle.plans.graduation.linkage import UNLINKED, link_records
from quadrangle.plans.graduation.registry import RUN_DATE
from quadrangle.plans.graduation.sync import DELETIONS_COPY, at_most, working_remote
from quadrangle.session import resolve_output_folder
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.remote import delete_remote
from quadrangle.sources.reports import dated_snapshot, read_dated_snapshots
from quadrangle.sources.runs import restartable_run
from quadrangle.sources.schemas import CANDIDATE_EXTRACTS, CEREMONIES_SCHEMA
from quadrangle.sources.tables import Table

RESTORATIONS_SNAPSHOT = "restaurado_sn"


@job
def remote_orphan_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    extracts: Sequence[str] = CANDIDATE_EXTRACTS,
    max_deletions: int | None = None,
    spare_mistyped: bool = False,
    delete_record: Callable[[str], None] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete the remote records of former candidates with no ceremony; return all records with ``is_deleted``.

    Records are appended to the daily audit snapshot before deletion. With ``spare_mistyped``, those that record
    linkage links to a candidate or sends to review are retained. If provided, ``delete_record`` is called with each
    ``sys_id`` to also delete the record from a live service.
    """
    folder = resolve_output_folder(spark, output_dir)
    candidates = read_candidate_rows(spark, data_dir, extracts)
    remote = working_remote(spark, data_dir, folder, run_date)
    audit_snapshot = dated_snapshot(spark, folder, DELETIONS_COPY, run_date)
    orphans = orphan_records(candidates, remote.read())
    if spare_mistyped:
        links = link_records(candidates, read_extract(spark, data_dir, "colacao"))
        orphans = semi_join(
            orphans, links.filter(col("decision") == UNLINKED), ["sys_id"]
        )
    orphans = at_most(orphans, max_deletions)

    with restartable_run(
        spark, folder, f"orphan_purge-{run_date:%Y-%m-%d}", data_dir, *extracts
    ) as run:
        if audit_snapshot.exists():
            audit_snapshot.append(
                anti_join(orphans, audit_snapshot.read(), ["sys_id"]), run.label
            )
            orphans = semi_join(orphans, audit_snapshot.read(), ["sys_id"])
        else:
            orphans = audit_snapshot.append(orphans, run.label)
        if delete_record:
            delete_remote(orphans, "sys_id", delete_record)
        remote.delete(orphans)
    deleted = anti_join(audit_snapshot.read(), remote.read(), ["sys_id"]).withColumn(
        "is_deleted", lit(True)
    )
    return remote.read().withColumn("is_deleted", lit(False)).unionByName(deleted)


def _read_deleted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deletion audit snapshots, keeping the most recently deleted version of each record."""
    snapshots = read_dated_snapshots(spark, folder, DELETIONS_COPY)
    return first_per_key(snapshots, ["sys_id"], [desc("run_date")]).select(
        *CEREMONIES_SCHEMA.names
    )


def restore_records(
    candidates: DataFrame, remote: Table, folder: str, run_date: date
) -> None:
    """Restore candidate records that appear in any deletion snapshot but are missing from the remote table.

    Records are first appended to the daily restorations snapshot. Reruns are idempotent, even after an interruption.
    """
    missing = anti_join(
        _read_deleted_records(remote.spark, folder), remote.read(), ["sys_id"]
    )
    to_restore = semi_join(missing, candidates, {"u_ra": "mat_sn"}, null_safe=True)
    snapshot = dated_snapshot(remote.spark, folder, RESTORATIONS_SNAPSHOT, run_date)
    snapshot.append(
        (
            anti_join(to_restore, snapshot.read(), ["sys_id"])
            if snapshot.exists()
            else to_restore
        ),
        f"part-{len(snapshot.labels())}",
    )
    remote.upsert(to_restore)


@job
def remote_purge_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    purge_date: date = RUN_DATE,
    run_date: date = RUN_DATE + timedelta(days=1),
    late_extracts: Sequence[str] = ("ead_201",),
    output_dir: str | None = None,
) -> DataFrame:
    """Restore records purged because of missing extracts; return all records with their ``record_state``.

    If the output folder has no deletion snapshot for ``purge_date``, a purge is first run without
    ``late_extracts`` to simulate the impact of their late arrival.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not dated_snapshot(spark, folder, DELETIONS_COPY, purge_date).exists():
        on_time_extracts = [
            name for name in CANDIDATE_EXTRACTS if name not in late_extracts
        ]
        remote_orphan_purge(
            spark,
            data_dir,
            run_date=purge_date,
            extracts=on_time_extracts,
            output_dir=folder,
        )
    remote = working_remote(spark, data_dir, folder, purge_date)
    restore_records(read_candidate_rows(spark, data_dir), remote, folder, run_date)

    current = remote.read()
    deleted = _read_deleted_records(spark, folder)
    state = when(col("record_state"), "restored").otherwise("kept")
    retained = flag_matched(current, deleted, ["sys_id"], "record_state").withColumn(
        "record_state", state
    )
    return retained.unionByName(
        anti_join(deleted, current, ["sys_id"]).withColumn(
            "record_state", lit("deleted")
        )
    )
