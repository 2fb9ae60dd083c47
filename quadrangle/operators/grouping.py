"""Grouped aggregations, including exact quantiles for groups of any size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from quadrangle.functions.numeric import nan_to_null
from quadrangle.operators.rows import all_not_null
from quadrangle.operators.sliced import SlicedWindow, sum_before, sum_overall


@dataclass(frozen=True)
class Quantile:
    """A measure for :func:`grouped_measures`: the exact quantile ``p`` of a column, ignoring null and NaN."""

    column: str
    p: float


def histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per group, ignoring null and NaN."""
    values = df.select(*keys, nan_to_null(value).alias("value")).filter(
        col("value").isNotNull()
    )
    return values.groupBy(*keys, "value").agg(count("*").alias("n"))


def add_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the per-group count of smaller values (``n_below``) and total count (``n_total``) to a histogram."""
    return SlicedWindow(keys, ["value"]).apply(
        counts, n_below=sum_before(col("n")), n_total=sum_overall(col("n"))
    )


def quantile(p: float) -> Column:
    """Aggregate a cumulative histogram to the linearly interpolated value at position ``p * (n - 1)``.

    Spark's built-in ``percentile`` gives the same result, but holds all of a group's values in one task's memory.
    """
    if not 0 <= p <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {p}")
    position = (col("n_total") - 1) * float(p)
    lower = F.max(when(col("n_below") <= floor(position), col("value")))
    upper = F.max(when(col("n_below") <= ceil(position), col("value")))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def grouped_measures(
    df: DataFrame, keys: Sequence[str], /, **measures: Column | Quantile
) -> DataFrame:
    """Group by ``keys`` and compute the named measures. Rows with a null in any key are excluded."""
    if not keys:
        raise ValueError("at least one key is needed")
    valid_rows = df.filter(all_not_null(keys))
    aggregates = [count("*").alias("_rows")]
    quantiles_by_column = defaultdict(list)
    for name, measure in measures.items():
        if isinstance(measure, Quantile):
            quantiles_by_column[measure.column].append(quantile(measure.p).alias(name))
        else:
            aggregates.append(measure.alias(name))

    result = valid_rows.groupBy(*keys).agg(*aggregates)
    for column, quantiles in quantiles_by_column.items():
        cumulative_counts = add_cumulative_counts(
            histogram(valid_rows, keys, col(column)), keys
        )
        result = result.join(
            cumulative_counts.groupBy(*keys).agg(*quantiles), list(keys), "left"
        )
    return result.select(*keys, *measures)


def distinct_count(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return a single row with the exact distinct count of a column. Null counts as a value."""
    return df.select(column).distinct().agg(count("*").alias(output_col))


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column, ignoring null and NaN."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_cols:
        raise ValueError("the table has no numeric column")
    numeric_df = df.select(
        *(nan_to_null(col(name)).alias(name) for name in numeric_cols)
    )
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in numeric_cols
    ]
    stats = numeric_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )

    key = ["column_name"]
    counts = histogram(
        numeric_df.unpivot([], numeric_cols, "column_name", "number"),
        key,
        col("number"),
    )
    quartiles = (
        add_cumulative_counts(counts, key)
        .groupBy(key)
        .agg(*(quantile(p / 100).alias(f"p{p}") for p in (25, 50, 75)))
    )
    return stats.join(quartiles, key, "left").select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )
