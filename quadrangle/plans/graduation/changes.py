"""Compute the four change sets that sync the registry and the remote table with the candidates.

Strings are compared exactly and key matching is null-safe. The registry identifies a student by ``ra``; the
remote service's ``u_ra`` holds a different identifier, the candidate's ``mat_sn``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim

from quadrangle.functions.dates import parse_date
from quadrangle.functions.text import is_filled, not_blank
from quadrangle.operators.joins import (
    semi_join,
    many_to_many_join,
    hint_shuffle_join,
    anti_join,
)
from quadrangle.operators.rows import union_all

CEREMONY_DATE = "u_data_colacao_digital"
CPF_JOIN_KEYS = {"cpf": "u_cpf"}
REMOTE_NUMBER_JOIN_KEYS = {"mat_sn": "u_ra"}


def unregistered_candidates(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the candidates whose registration number is not in the registry."""
    return anti_join(candidates, registry, ["ra"], null_safe=True)


def new_registrations(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows to insert: unregistered candidates with an academic secretary to sign their record."""
    return unregistered_candidates(
        candidates.filter(col("secretarioacademico").isNotNull()), registry
    )


def pending_uploads(inserted: DataFrame, remote: DataFrame) -> DataFrame:
    """Return newly registered students missing from the remote service, with ``mat_sn`` aliased as ``ra``."""
    missing = anti_join(inserted, remote, REMOTE_NUMBER_JOIN_KEYS, null_safe=True)
    return missing.select(col("mat_sn").alias("ra"), "cpf", "sistema")


def orphan_records(candidates: DataFrame, remote: DataFrame) -> DataFrame:
    """Return the remote records to delete: no ceremony has been held and the student is no longer a candidate."""
    awaiting_ceremony = remote.filter(col(CEREMONY_DATE) == "")
    return anti_join(
        awaiting_ceremony,
        hint_shuffle_join(candidates),
        {"u_ra": "mat_sn"},
        null_safe=True,
    )


def held_ceremonies(remote: DataFrame) -> DataFrame:
    """Return the remote records treated as held ceremonies: all except those whose date is exactly ``''``."""
    return remote.filter(not_blank(col(CEREMONY_DATE)))


def is_valid_ceremony_record() -> Column:
    """Check for a non-blank taxpayer id and a parseable ceremony date. Stricter than :func:`held_ceremonies`."""
    return is_filled(trim("u_cpf")) & parse_date(col(CEREMONY_DATE)).isNotNull()


def released_records(registry: DataFrame, remote: DataFrame) -> DataFrame:
    """Join registry rows to held ceremonies on taxpayer id and mark each pair as released (``ativo`` = 1)."""
    return many_to_many_join(
        registry, held_ceremonies(remote), CPF_JOIN_KEYS, null_safe=True
    ).withColumn("ativo", lit(1))


def released_numbers(registry: DataFrame, remote: DataFrame) -> DataFrame:
    """Return the registration numbers of :func:`released_records`, using a semi join to avoid fan-out."""
    return semi_join(
        registry, held_ceremonies(remote), CPF_JOIN_KEYS, null_safe=True
    ).select("ra")


def awaiting_release(registry: DataFrame, registration_numbers: DataFrame) -> DataFrame:
    """Return the unreleased registry rows for the given registration numbers."""
    return semi_join(
        registry.filter(~col("ativo").eqNullSafe(1)), registration_numbers, ["ra"]
    )


class ChangeSets(NamedTuple):
    """The change sets for a single sync run."""

    insert: DataFrame
    upload: DataFrame
    delete: DataFrame
    release: DataFrame

    def listing(self) -> DataFrame:
        """Return one row per change, tagged with its ``change_type``."""
        change_dfs = (
            self.insert.select("ra", "cpf", "sistema"),
            self.upload,
            self.delete.select(
                col("u_ra").alias("ra"), col("u_cpf").alias("cpf"), "sys_id"
            ),
            self.release.select("ra", "cpf", "sys_id"),
        )
        return union_all(
            df.select(lit(name).alias("change_type"), "*")
            for name, df in zip(self._fields, change_dfs)
        )
