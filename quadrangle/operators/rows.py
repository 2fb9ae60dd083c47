"""Helpers for filtering, unioning and previewing rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    inline,
    lit,
    row_number,
    struct,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so Spark does not inline it into downstream filters and projections."""
    return explode(array(expr))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python workers."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(records.cast(f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def head_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, numbered from 1 in ``row_no``.

    Each task keeps its local top ``n``, so there is no global sort and only ``n`` rows are numbered.
    """
    sort_cols = [asc_nulls_last(name) for name in order]
    return (
        df.orderBy(*sort_cols)
        .limit(n)
        .select(row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*")
    )
