"""Restartable end-to-end pipeline for the campus study."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from quadrangle.catalog import job
from quadrangle.functions.numeric import sum_or_zero
from quadrangle.operators.rows import union_all
from quadrangle.plans.study.consolidation import (
    CONSOLIDATED_TABLE,
    GRADUATED_REPORT,
    consolidate_students,
    filter_past_course_end,
)
from quadrangle.plans.study.inputs import (
    CONSULTANTS,
    DUE_MONTH,
    PILOT_CAMPUSES,
    SEED,
    StudyInputs,
)
from quadrangle.plans.study.portfolios import (
    PILOT_STUDENTS_REPORT,
    PORTFOLIO_KEY,
    PORTFOLIO_REPORT,
    assign_random_portfolios,
)
from quadrangle.plans.study.profiles import CAMPUS_KEY, CAMPUS_REPORT, profile_students
from quadrangle.session import resolve_output_folder, run_concurrently
from quadrangle.sources.folders import exists, leave_marker
from quadrangle.sources.reports import report_export
from quadrangle.sources.runs import restartable_run

STUDY_REPORTS = (
    CONSOLIDATED_TABLE,
    CAMPUS_REPORT,
    PILOT_STUDENTS_REPORT,
    PORTFOLIO_REPORT,
    GRADUATED_REPORT,
)


def _control_totals(name: str, saved: DataFrame) -> DataFrame:
    n_students = (
        sum_or_zero("qtd_alunos") if "qtd_alunos" in saved.columns else count("alucod")
    )
    return saved.select(
        lit(name).alias("output_name"),
        n_students.alias("n_students"),
        count_distinct("unidade_mkt").alias("n_campuses"),
    )


@job
def campus_study_run(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    pilot_campuses: Sequence[str] = PILOT_CAMPUSES,
    consultants: int = CONSULTANTS,
    seed: int = SEED,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the study's five outputs from its six sources, and return student and campus counts per output.

    The consolidated table acts as a checkpoint. A run interrupted after writing it resumes from that table
    without reading the sources; after a completed run, the next one reads the sources again.
    """
    folder = resolve_output_folder(spark, output_dir)
    with restartable_run(spark, folder, "campus_study", data_dir, due_month) as run:
        consolidated_path = f"{folder}/{CONSOLIDATED_TABLE}"
        if exists(spark, f"{consolidated_path}/_{run.label}"):
            students = spark.read.parquet(consolidated_path)
        else:
            students = consolidate_students(
                StudyInputs.read(spark, data_dir), due_month
            )
            students = report_export(students, folder, CONSOLIDATED_TABLE)
            leave_marker(spark, f"{consolidated_path}/_{run.label}")
        assignments = assign_random_portfolios(
            students, pilot_campuses, consultants, seed
        )
        reports = {
            CAMPUS_REPORT: (profile_students(students, CAMPUS_KEY), CAMPUS_KEY),
            PILOT_STUDENTS_REPORT: (assignments, ()),
            PORTFOLIO_REPORT: (
                profile_students(assignments, PORTFOLIO_KEY),
                PORTFOLIO_KEY,
            ),
            GRADUATED_REPORT: (filter_past_course_end(students), ()),
        }
        exported_reports = run_concurrently(
            spark,
            [
                partial(report_export, df, folder, name, order_by, file_format)
                for name, (df, order_by) in reports.items()
            ],
        )
    return union_all(
        map(
            _control_totals,
            [CONSOLIDATED_TABLE, *reports],
            [students, *exported_reports],
        )
    )
