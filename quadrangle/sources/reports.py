"""Report exports to fixed paths, and audit snapshots partitioned by run date."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from quadrangle.functions.dates import date_stamp
from quadrangle.session import resolve_output_folder
from quadrangle.sources.folders import exists, find_paths, move
from quadrangle.sources.tables import Table

# The CSV options distinguish null from '' and preserve whitespace, quotes and line breaks in strings.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "nullValue": r"\N",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}


def report_export(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    order_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write a report to the plain Parquet or CSV folder ``name`` and read it back.

    The report is staged and then replaces the previous version, which is archived under ``_earlier``. With atomic
    folder renames, readers never see a partial report, but a failure between the two renames leaves the path missing.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown report format {file_format!r}; choose from {', '.join(FORMAT_OPTIONS)}"
        )
    spark = rows.sparkSession
    options = FORMAT_OPTIONS[file_format]
    folder = resolve_output_folder(spark, output_dir)
    version = f"{name}-{uuid.uuid4().hex}"
    staging_path = f"{folder}/_drafts/{version}"
    path = f"{folder}/{name}"
    (rows.orderBy(*order_by) if order_by else rows).write.save(
        staging_path, file_format, **options
    )
    if exists(spark, path):
        move(spark, path, f"{folder}/_earlier/{version}")
    move(spark, staging_path, path)
    return spark.read.load(path, file_format, rows.schema, **options)


def dated_snapshot(
    spark: SparkSession, output_dir: str, name: str, run_date: date
) -> Table:
    """Return the snapshot table for ``run_date``. Overwriting it, even with no rows, does not affect other dates."""
    return Table(spark, f"{output_dir}/{name}/run_date={run_date:%Y-%m-%d}")


def read_dated_snapshots(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read all audit snapshots, prepending ``run_date`` and ``snapshot_name``. Filters on the date prune files."""
    root = f"{output_dir}/{name}"
    folders = [
        folder
        for partition in find_paths(spark, f"{root}/run_date=*")
        for folder in Table(spark, partition).folders()
    ]
    if not folders:
        raise FileNotFoundError(f"no complete copy under {root}")
    run_date = substring_index(
        substring_index("_metadata.file_path", "run_date=", -1), "/", 1
    ).cast("date")
    return spark.read.parquet(*folders).select(
        run_date.alias("run_date"),
        date_stamp(name, run_date).alias("snapshot_name"),
        "*",
    )
