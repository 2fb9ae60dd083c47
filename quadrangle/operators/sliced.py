"""Running totals and other window aggregates for groups that are too large for one task.

A SQL window sends a whole group to one task. Here the rows are range-partitioned into slices of similar size, each
slice is scanned independently, and one summary row per slice carries the totals across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from quadrangle.operators.joins import lookup
from quadrangle.session import materialize

SLICE = "_slice"


class Scan(NamedTuple):
    """A window aggregate, with a function that combines a slice's local result with the carry from other slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: Callable[[WindowSpec, Sequence[str]], WindowSpec]

    def over(self, value: Column, group: WindowSpec, order: Sequence[str]) -> Column:
        """Apply the aggregate as a window function."""
        return self.aggregate(value).over(self.frame(group, order))


def _preceding_rows_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_rows_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # Spark rescans a frame that ends at "unbounded following" for every row, so reverse the sort order instead.
    return group.orderBy(*map(desc, order)).rowsBetween(Window.unboundedPreceding, -1)


def _all_rows_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum over the group's preceding rows; 0 for its first row."""
    return Scan(value, F.sum, _null_safe_add, _preceding_rows_window)


def sum_overall(value: Column) -> Scan:
    """Build a scan for the sum over the whole group."""
    return Scan(
        value,
        F.sum,
        lambda slice_total, group_total: coalesce(group_total, slice_total),
        _all_rows_window,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum non-null value in the group's preceding rows."""
    return Scan(value, F.max, greatest, _preceding_rows_window)


def min_after(value: Column) -> Scan:
    """Build a scan for the minimum non-null value in the group's following rows."""
    return Scan(value, F.min, least, _following_rows_window)


@dataclass(frozen=True)
class SlicedWindow:
    """A window grouped by ``keys`` and sorted ascending by ``order``. Together these must uniquely identify a row."""

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID. Range boundaries are sampled, so materialize the result to keep them stable."""
        return materialize(
            df.repartitionByRange(*self.keys, *self.order).withColumn(
                SLICE, spark_partition_id()
            )
        )

    def scan(self, sliced: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan to the output of :meth:`cut`."""
        # A single input file means a single slice, so there is no carry between slices.
        df, carry_cols = sliced, dict.fromkeys(scans, lit(None))
        if len(sliced.inputFiles()) > 1:
            df = lookup(
                sliced,
                broadcast(self._carried(sliced, scans)),
                [SLICE, *self.keys],
                null_safe=True,
            )
            carry_cols = {name: col(f"_carried_{name}") for name in scans}
        slice_window = Window.partitionBy(SLICE, *self.keys)
        result_cols = (
            scan.combine(
                scan.over(scan.value, slice_window, self.order), carry_cols[name]
            ).alias(name)
            for name, scan in scans.items()
        )
        return df.select(*sliced.columns, *result_cols)

    def apply(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Partition the rows into slices and apply the scans in one step."""
        return self.scan(self.cut(df), **scans).drop(SLICE)

    def _carried(self, sliced: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute each slice's carry for groups that span multiple slices: at most two rows per slice boundary."""
        window = Window.partitionBy(*self.keys)
        return (
            sliced.groupBy(SLICE, *self.keys)
            .agg(
                *(
                    scan.aggregate(scan.value).alias(name)
                    for name, scan in scans.items()
                )
            )
            .withColumns(
                {
                    f"_carried_{name}": scan.over(col(name), window, [SLICE])
                    for name, scan in scans.items()
                }
            )
            .withColumn("_slices", count("*").over(_all_rows_window(window, [SLICE])))
            .filter(col("_slices") > 1)
            .drop("_slices", *scans)
        )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``position`` column with the 0-based row number within each group."""
    return SlicedWindow(keys, order).apply(df, position=sum_before(lit(1)))
