"""Ranking and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    lead,
    row_number,
    when,
)

from quadrangle.functions.numeric import nan_to_null
from quadrangle.operators.grouping import add_cumulative_counts, histogram
from quadrangle.operators.joins import lookup
from quadrangle.operators.rows import all_not_null


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` up to 1000, Spark applies the group limit in each task before the shuffle, so a hot key adds no cost.
    """
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def keep_untied_top(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Keep the row with the highest value per non-null key. Keys with a tie for the highest value are dropped."""
    with_value = df.withColumn("_value", nan_to_null(value)).filter(
        all_not_null([*keys, "_value"])
    )
    next_value = lead("_value").over(Window.partitionBy(*keys).orderBy("_place"))
    return (
        top_per_key(with_value, keys, [desc("_value")], 2, "_place")
        .withColumn("_sole", ~next_value.eqNullSafe(col("_value")))
        .filter((col("_place") == 1) & col("_sole"))
        .select(*df.columns)
    )


def keep_singleton_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose non-null key occurs exactly once. All rows of a duplicate key are dropped, even if identical."""
    non_key_aggs = [first(name).alias(name) for name in df.columns if name not in keys]
    per_key = (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("_rows"), *non_key_aggs)
    )
    return per_key.filter(col("_rows") == 1).select(*df.columns)


def average_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    rank_col: str,
    *,
    small_groups: bool = False,
) -> DataFrame:
    """Add each row's 1-based rank within its key by descending value. Ties get their average rank.

    Rows with a missing value or key get a null rank. Ranks are computed from a histogram, which scales to groups of
    any size; ``small_groups`` uses a single window instead, for tables already reduced to a few rows per key.
    """
    with_value = df.withColumn("_value", when(all_not_null(keys), nan_to_null(value)))
    if small_groups:
        window = Window.partitionBy(*keys).orderBy(desc_nulls_last("_value"))
        n_tied = count("*").over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        rank = F.rank().over(window) + (n_tied - 1) / 2
        return with_value.withColumn(
            rank_col, when(col("_value").isNotNull(), rank)
        ).drop("_value")

    rank = col("n_total") - col("n_below") - (col("n") - 1) / 2
    cumulative_counts = add_cumulative_counts(
        histogram(with_value, keys, col("_value")), keys
    )
    ranks = cumulative_counts.select(
        *keys, col("value").alias("_value"), rank.alias(rank_col)
    )
    return lookup(with_value, ranks, [*keys, "_value"]).drop("_value")
