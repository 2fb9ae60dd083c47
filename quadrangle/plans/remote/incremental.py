"""Incremental extraction of the records created in the remote service since the last run."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quadrangle.operators.joins import anti_join
from quadrangle.plans.remote.records import (
    DEFAULT_CREATION_CUTOFF,
    filter_created_after,
)
from quadrangle.session import materialize
from quadrangle.sources.remote import PAGE_SIZE, PagedService, paged_rest_scan
from quadrangle.sources.schemas import (
    CEREMONIES_SCHEMA,
    DATE,
    LOCAL_TIME,
    REMOTE_RECORDS_SCHEMA,
    build_schema,
)
from quadrangle.sources.tables import Table

LANDING_SCHEMA = build_schema(*CEREMONIES_SCHEMA, created_at=LOCAL_TIME, run_date=DATE)

_WATERMARK_FORMAT = "%Y%m%dT%H%M%S"


def extract_new_records(
    spark: SparkSession,
    service: PagedService,
    path: str,
    run_date: date,
    *,
    since: datetime = DEFAULT_CREATION_CUTOFF,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Append new records created after ``since`` to the landing table at ``path``, and return the full table.

    Each write is labelled with its latest creation time, so the records and the watermark are committed together.
    The next run refetches the watermark's second, since more records may have been created within it.
    """
    landing_table = Table(spark, path, LANDING_SCHEMA)
    watermarks = [
        datetime.strptime(label.rpartition("-")[2], _WATERMARK_FORMAT)
        for label in landing_table.labels()
        if "-through-" in label
    ]
    cutoff = max(
        [since, *(watermark - timedelta(seconds=1) for watermark in watermarks)]
    )
    fetched = paged_rest_scan(
        spark, service, REMOTE_RECORDS_SCHEMA, since=cutoff, page_size=page_size
    )
    new_records = materialize(
        anti_join(
            filter_created_after(fetched, cutoff), landing_table.read(), ["sys_id"]
        )
    )
    if new_watermark := new_records.agg(F.max("created_at")).first()[0]:
        landing_table.append(
            new_records.withColumn("run_date", lit(run_date)),
            f"load-{len(watermarks) + 1}-through-{new_watermark:{_WATERMARK_FORMAT}}",
        )
    return landing_table.read()
