"""Equi-joins for tables with null, duplicate or heavily skewed join keys.

Keys are given as column names that both sides share, or as ``{left name: right name}``. With ``null_safe``
a null key matches a null key; without it a null key matches nothing, as in SQL.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle. A plain
join onto an aggregate reuses the aggregate's partitioning, so a hot key stays in one task. The joins here
always compare with ``<=>``, which partitions differently: the aggregated side is reshuffled and the hot
key can be split. They add no hints, so Spark still broadcasts a side that it measures as small, unless
:func:`hint_shuffle_join` is applied. Prefer ``DataFrame.join`` when both sides have few rows per key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from quadrangle.operators.rows import all_of, all_not_null, union_all
from quadrangle.session import materialize, get_shuffle_partitions

Keys = Sequence[str] | Mapping[str, str]

_TILE_KEYS = ["_key", "_left", "_right"]


def _normalise_join_keys(on: Keys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the input.

    Spark estimates size from compressed files and ignores the rows that an explode adds. It can therefore estimate
    millions of rows at a few megabytes, collect them on the driver, and broadcast them to every task.
    """
    return df.hint("merge")


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join the lookup table ``right``, which has few rows per key, onto ``left``, which may have any number.

    A join key with the same name on both sides appears once in the result; otherwise both columns are kept.
    """
    key_map = _normalise_join_keys(on)
    if not null_safe:
        right = right.filter(all_not_null(key_map.values()))
    aliases = {name: f"_right_{name}" for name in key_map}
    right = right.select(
        *(col(key_map[name]).alias(alias) for name, alias in aliases.items()),
        *(name for name in right.columns if key_map.get(name) != name),
    )
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right, join_condition, how).drop(*aliases.values())


def _distinct_keys(right: DataFrame, on: Keys) -> DataFrame:
    return right.select(
        *(col(r_key).alias(l_key) for l_key, r_key in _normalise_join_keys(on).items())
    ).distinct()


def semi_join(
    left: DataFrame, right: DataFrame, on: Keys, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``."""
    return lookup(
        left, _distinct_keys(right, on), list(on), "left_semi", null_safe=null_safe
    )


def anti_join(
    left: DataFrame, right: DataFrame, on: Keys, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``."""
    return lookup(
        left, _distinct_keys(right, on), list(on), "left_anti", null_safe=null_safe
    )


def flag_matched(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    flag_col: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Add a boolean column to ``left`` indicating whether each row has a matching key in ``right``."""
    flags = _distinct_keys(right, on).withColumn(flag_col, lit(True))
    return lookup(left, flags, list(on), null_safe=null_safe).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def _plan_skewed_key_grids(
    left: DataFrame, right: DataFrame, pairs_per_tile: int
) -> DataFrame:
    """Return the keys with more than ``pairs_per_tile`` row pairs, and each side's shard count for square tiles."""
    counts = left.groupBy("_key").agg(count("*").cast("double").alias("ours"))
    counts = counts.join(right.groupBy("_key").agg(count("*").alias("theirs")), "_key")
    n_tiles = ceil(col("ours") * col("theirs") / pairs_per_tile)
    left_shards = least(n_tiles, ceil(col("ours") / math.sqrt(pairs_per_tile)))
    right_shards = ceil(n_tiles / left_shards)
    return counts.filter(n_tiles > 1).select(
        "_key", left_shards.alias("_left"), right_shards.alias("_right")
    )


def _replicate_to_tiles(
    df: DataFrame, grids: DataFrame, salt_col: str, replica_col: str, n_partitions: int
) -> DataFrame:
    """Salt the rows of skewed keys into shards (``salt_col``) and replicate them per opposite shard (``replica_col``).

    Exact duplicates would all hash to the same shard, so they are shuffled as counts, which are split across shards.
    """
    counts = (
        lookup(df, grids, ["_key"], "inner")
        .groupBy(*df.columns, salt_col, replica_col)
        .agg(count("*").alias("_n"))
    )
    n_splits = least("_n", salt_col)
    salted = counts.withColumn("_part", explode(sequence(lit(0), n_splits - 1))).select(
        *df.columns,
        pmod(F.hash(*df.columns) + col("_part"), salt_col).alias(salt_col),
        explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
        floor((col("_n") + col("_part")) / n_splits).cast("int").alias("_n"),
    )
    repartitioned = salted.repartition(n_partitions, *_TILE_KEYS)
    return repartitioned.withColumn("_n", explode(array_repeat(lit(0), "_n"))).drop(
        "_n"
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    *,
    null_safe: bool = False,
    pairs_per_tile: int = 250_000,
) -> DataFrame:
    """Inner join on keys that may have duplicates on both sides.

    Such a key can produce a huge result from an input too small for AQE to detect as skewed. Each skewed key is salted
    into a grid of tiles of about ``pairs_per_tile`` row pairs. The tiles are shuffled to a fixed number of partitions,
    which Spark neither coalesces nor replaces with a broadcast. The other keys are joined without salting.
    """
    key_map = _normalise_join_keys(on)
    spark = left.sparkSession
    if not null_safe:
        left, right = left.filter(all_not_null(key_map)), right.filter(
            all_not_null(key_map.values())
        )
    # Struct equality is null-safe per field, and requires the same field types on both sides.
    key_type = (
        left.select(*key_map).union(right.select(*key_map.values())).schema.toNullable()
    )
    shared_keys = [l_key for l_key, r_key in key_map.items() if l_key == r_key]
    left = left.withColumn("_key", struct(*key_map).cast(key_type))
    right = right.withColumn("_key", struct(*key_map.values()).cast(key_type)).drop(
        *shared_keys
    )

    grids = materialize(_plan_skewed_key_grids(left, right, pairs_per_tile))
    if grids.isEmpty():
        return left.join(right, "_key").drop("_key")
    n_partitions = max(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    hot_left = _replicate_to_tiles(left, grids, "_left", "_right", n_partitions)
    hot_right = _replicate_to_tiles(right, grids, "_right", "_left", n_partitions)
    cold_left, cold_right = (
        lookup(side, grids, ["_key"], "left_anti") for side in (left, right)
    )
    return (
        cold_left.join(cold_right, "_key")
        .drop("_key")
        .unionByName(hot_left.join(hot_right, _TILE_KEYS).drop(*_TILE_KEYS))
    )


def indicator_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "full",
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Perform a left or full outer join, tagging rows ``both``, ``left_only`` or ``right_only`` in ``merge_side``.

    Overlapping columns other than shared join keys get the suffixes ``_x`` and ``_y``. The three subsets are
    computed separately, because Spark cannot split a hot key in a full outer join.
    """
    if how not in ("left", "full"):
        raise ValueError(f"how must be 'left' or 'full', not {how!r}")
    key_map = _normalise_join_keys(on)
    overlapping_cols = [
        name
        for name in left.columns
        if name in right.columns and key_map.get(name) != name
    ]
    left_renames, right_renames = (
        {name: name + suffix for name in overlapping_cols} for suffix in ("_x", "_y")
    )
    left, right = left.withColumnsRenamed(left_renames), right.withColumnsRenamed(
        right_renames
    )
    key_map = {
        left_renames.get(l_key, l_key): right_renames.get(r_key, r_key)
        for l_key, r_key in key_map.items()
    }

    subsets = {
        "both": many_to_many_join(left, right, key_map, null_safe=null_safe),
        "left_only": anti_join(left, right, key_map, null_safe=null_safe),
    }
    if how == "full":
        reverse_key_map = {r_key: l_key for l_key, r_key in key_map.items()}
        subsets["right_only"] = anti_join(
            right, left, reverse_key_map, null_safe=null_safe
        )
    tagged = union_all(
        subset.withColumn("merge_side", lit(side)) for side, subset in subsets.items()
    )
    return tagged.select(*subsets["both"].columns, "merge_side")


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    skip_nulls: bool = False,
) -> DataFrame:
    """Update matching rows of ``target`` with the non-key columns of ``updates``.

    As with SQL's UPDATE, no rows are inserted and a null key matches nothing. If a key has several updates, the
    greatest by struct ordering is applied. With ``skip_nulls``, a null in an update keeps the existing value.
    """
    columns = [name for name in updates.columns if name not in keys]
    deduplicated = updates.groupBy(*keys).agg(F.max(struct(*columns)).alias("_change"))
    update = col("_change")

    def resolve_value(name: str) -> Column:
        candidate = update[name] if skip_nulls else update
        return when(candidate.isNotNull(), update[name]).otherwise(col(name))

    return (
        lookup(target, deduplicated, keys)
        .withColumns({name: resolve_value(name) for name in columns})
        .drop("_change")
    )
