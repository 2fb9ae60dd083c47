"""Deterministic random assignment based on a seed and a key, reproducible across retries and reruns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    substring,
)


def seeded_hash(keys: Sequence[str], seed: int) -> Column:
    """Hash the key columns to a uniform 60-bit integer. Uses MD5 so results can be audited in any database."""
    key_parts = [coalesce(col(key).cast("string"), lit("")) for key in keys]
    digest = md5(concat_ws(":", lit(str(seed)), *key_parts))
    return conv(substring(digest, 1, 15), 16, 10).cast("long")


def assign_round_robin(index: Column, n_consultants: int) -> Column:
    """Map an index to a 1-based consultant number in round-robin order."""
    if n_consultants < 1:
        raise ValueError(f"there must be at least one consultant, not {n_consultants}")
    return (pmod(index, lit(n_consultants)) + 1).cast("int")


def assign_consultant(keys: Sequence[str], n_consultants: int, seed: int) -> Column:
    """Assign a consultant uniformly at random. Rows with the same key get the same consultant."""
    return assign_round_robin(seeded_hash(keys, seed), n_consultants)
