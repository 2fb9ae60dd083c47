"""Publishing of the study reports and graduation sync lists to fixed paths for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from quadrangle.catalog import job
from quadrangle.functions.numeric import sum_or_zero
from quadrangle.operators.rows import union_all
from quadrangle.plans.graduation.registry import RELEASES_SNAPSHOT, RUN_DATE
from quadrangle.plans.graduation.sync import (
    DELETIONS_COPY,
    UPLOADS_COPY,
    planned_changes,
)
from quadrangle.plans.remote.archive import ARCHIVE_COPY
from quadrangle.plans.study.inputs import DUE_MONTH
from quadrangle.plans.study.run import STUDY_REPORTS, campus_study_run
from quadrangle.session import resolve_output_folder, run_concurrently
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.reports import report_export
from quadrangle.sources.schemas import CEREMONIES_SCHEMA


def compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for each column of each report, so that consumers can validate their copies."""

    def build_column_totals(column_no: int, name: str, dtype: str) -> Column:
        text = col(name) if dtype == "string" else lit(None).cast("string")
        return struct(
            lit(name).alias("column_name"),
            lit(column_no).alias("column_no"),
            count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("n_null"),
            count_if(text == "").alias("n_empty"),
            sum_or_zero(length(text)).alias("n_chars"),
        )

    def compute_report_totals(name: str, df: DataFrame) -> DataFrame:
        totals = array(
            *(
                build_column_totals(column_no, *column)
                for column_no, column in enumerate(df.dtypes, 1)
            )
        )
        return df.agg(totals.alias("columns")).select(
            lit(name).alias("report_name"), inline("columns")
        )

    return union_all(compute_report_totals(name, df) for name, df in reports.items())


@job
def publish_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the five study reports and the four daily graduation lists, and return control totals per column.

    Each is written to its own plain Parquet folder, with list names suffixed by the run date. A rerun overwrites
    them but preserves lists from other dates. Totals are computed by reading each folder back as plain Parquet.
    """
    folder = resolve_output_folder(spark, output_dir)
    changes = planned_changes(spark, data_dir)
    daily_lists = {
        f"{UPLOADS_COPY}_{run_date}": changes.upload,
        f"{DELETIONS_COPY}_{run_date}": changes.delete,
        f"{RELEASES_SNAPSHOT}_{run_date}": changes.release,
        f"{ARCHIVE_COPY}_{run_date}": read_extract(
            spark, data_dir, "colacao", CEREMONIES_SCHEMA
        ),
    }
    run_study = partial(
        campus_study_run, spark, data_dir, due_month=due_month, output_dir=folder
    )
    run_concurrently(
        spark,
        [
            run_study,
            *(
                partial(report_export, df, folder, name)
                for name, df in daily_lists.items()
            ),
        ],
    )
    return compute_control_totals(
        {
            name: spark.read.parquet(f"{folder}/{name}")
            for name in (*STUDY_REPORTS, *daily_lists)
        }
    )
