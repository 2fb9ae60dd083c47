"""Deduplication over a stream's full history, at a per-batch cost that does not grow with that history.

Without a watermark, Spark's state store could never evict a row. A ledger stores the rows in Parquet instead,
partitioned by day, and each batch lists and reads only the partitions that it can match.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from quadrangle.functions.dates import epoch_micros
from quadrangle.operators.joins import lookup
from quadrangle.sources.folders import exists, find_paths, leave_marker
from quadrangle.sources.schemas import BIGINT, LOCAL_TIME, build_schema

Days = Iterable[date | str | None]

_UNKNOWN_DAY = "unknown"


def to_numeric_time(time_col: str) -> Column:
    """Convert a date or local timestamp to epoch microseconds, as Spark cannot use local timestamps for data skipping."""
    return epoch_micros(col(time_col).cast(LOCAL_TIME))


def collect_days(
    rows: DataFrame, time_col: str, offsets: Iterable[int] = (0,)
) -> set[date | None]:
    """Collect the distinct dates in ``time_col``, shifted by each offset. The date range bounds the result size."""
    days = [
        day for (day,) in rows.select(col(time_col).cast("date")).distinct().collect()
    ]
    return {day and day + timedelta(days=offset) for offset in offsets for day in days}


def _list_partition_folders(
    spark: SparkSession, path: str, days: Days, only: str, without: str | None
) -> list[str]:
    def should_include(partition_dir: str) -> bool:
        label, _, attempt_id = partition_dir.rpartition("/batch=")[2].rpartition(".")
        return label != without and exists(
            spark, f"{path}/_batches/{label}/{attempt_id}"
        )

    patterns = (
        f"{path}/_days/day={day or _UNKNOWN_DAY}/batch={only}.*" for day in days
    )
    return [
        partition_dir
        for pattern in patterns
        for partition_dir in find_paths(spark, pattern)
        if should_include(partition_dir)
    ]


def read_ledger(
    spark: SparkSession, path: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the committed rows of the ledger at ``path``, optionally restricted to the given days."""
    if not (
        partition_dirs := _list_partition_folders(
            spark, path, ["*"] if days is None else days, "*", None
        )
    ):
        raise FileNotFoundError(f"no such rows at {path}")
    return spark.read.parquet(*partition_dirs).drop("arrival")


class Ledger:
    """A deduplicated row store, partitioned by the date of ``filed_by``. Rows with the same ``key`` must be identical.

    Duplicate lookups are filtered by ``arrival``, so a late row is compared with only a small part of its partition.
    Each batch attempt writes to its own directories, which become visible once that attempt's commit marker exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        filed_by: str,
        arrival: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.filed_by = filed_by
        self.arrival = arrival or filed_by

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return exists(self.spark, f"{self.path}/_batches")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(["*"]).drop("arrival")

    def on(self, days: Iterable[date | None], without: str | None = None) -> DataFrame:
        """Read the given day partitions, excluding the batch labelled ``without``."""
        return self._scan(days, without=without).drop("arrival")

    def admit(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append and return the rows not already in the ledger. A replayed batch returns the rows it originally added."""
        day = coalesce(
            col(self.filed_by).cast("date").cast("string"), lit(_UNKNOWN_DAY)
        )
        rows = batch_df.select(
            *self.schema.names, to_numeric_time(self.arrival).alias("arrival")
        )
        # Computing the bounds costs an extra scan of the batch, which is worthwhile only if there is history to prune.
        bounds = rows.agg(collect_set(day), F.min("arrival"), F.max("arrival"))
        days, min_arrival, max_arrival = (
            bounds.first() if self.exists() else (["*"], None, None)
        )
        if find_paths(self.spark, f"{self.path}/_batches/{label}/*"):
            return self._scan(days, only=label).drop("arrival")

        existing_rows = self._scan(days).filter(
            col("arrival").between(min_arrival, max_arrival) | col("arrival").isNull()
        )
        new_rows = lookup(
            rows.distinct(), existing_rows, self.key, "left_anti", null_safe=True
        )
        attempt_id = uuid.uuid4().hex
        # Rebalancing avoids many small files per day while still splitting a skewed day across several tasks.
        output_rows = (
            new_rows.withColumn("day", day)
            .hint("rebalance", "day")
            .withColumn("batch", lit(f"{label}.{attempt_id}"))
        )
        output_rows.write.parquet(f"{self.path}/_days", "append", ["day", "batch"])
        leave_marker(self.spark, f"{self.path}/_batches/{label}/{attempt_id}")
        return self._scan(days, only=label).drop("arrival")

    def _scan(
        self, days: Days, only: str = "*", without: str | None = None
    ) -> DataFrame:
        partition_dirs = _list_partition_folders(
            self.spark, self.path, days, only, without
        )
        rows = self.spark.read.schema(
            build_schema(*self.schema, arrival=BIGINT)
        ).parquet(*partition_dirs)
        return rows if partition_dirs else rows.limit(0)
