"""Reports on remote record creation times and ceremony lead times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, when

from quadrangle.catalog import job
from quadrangle.functions.dates import parse_date, parse_timestamp, year_month
from quadrangle.operators.grouping import Quantile, grouped_measures
from quadrangle.sources.extracts import read_extract

DEFAULT_CREATION_CUTOFF = datetime(2020, 1, 1)


def filter_created_after(records: DataFrame, since: datetime) -> DataFrame:
    """Return records created strictly after ``since`` (local time), with the creation time parsed as ``created_at``.

    Well-formed timestamps sort lexicographically. Comparing the raw string lets predicate pushdown skip older files.
    """
    filtered = records.filter(col("sys_created_on") > since.isoformat(" ", "seconds"))
    parsed = filtered.withColumn(
        "created_at", parse_timestamp(col("sys_created_on"))
    ).drop("sys_created_on")
    return parsed.filter(col("created_at").isNotNull())


@job
def remote_created_after(
    spark: SparkSession, data_dir: str, *, since: datetime = DEFAULT_CREATION_CUTOFF
) -> DataFrame:
    """Read only the remote records created after the last extract."""
    return filter_created_after(read_extract(spark, data_dir, "colacao"), since)


@job
def ceremony_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time in days from a remote record's creation to its ceremony, by creation month.

    A record is pending if its date is ``''``, and unusable if the date is null, invalid or earlier than creation.
    """
    raw_ceremony_date = col("u_data_colacao_digital")
    created_at = parse_timestamp(col("sys_created_on"))
    lead_days = datediff(parse_date(raw_ceremony_date), created_at.cast("date"))
    records = read_extract(spark, data_dir, "colacao").withColumns(
        {
            "created_month": year_month(created_at),
            "lead_days": when(lead_days >= 0, lead_days),
        }
    )
    n_pending = count_if(raw_ceremony_date == "")
    n_dated = count("lead_days")
    return grouped_measures(
        records,
        ["created_month"],
        n_records=count("*"),
        n_pending=n_pending,
        n_dated=n_dated,
        n_unusable=count("*") - n_pending - n_dated,
        median_days=Quantile("lead_days", 0.5),
        p90_days=Quantile("lead_days", 0.9),
    )
