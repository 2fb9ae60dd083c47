"""The twenty profile measures for a group of consolidated student records, computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from quadrangle.functions.numeric import float_ratio, sum_or_zero
from quadrangle.functions.students import COURSE_PHASES, FUNDING_CLASSES

CATEGORIES = (*FUNDING_CLASSES, *COURSE_PHASES)
SHARES = tuple(f"perc_{category}" for category in CATEGORIES)


def group_kpis(student_col: str, fee_col: str, calls_col: str) -> dict[str, Column]:
    """Return student count, mean fee and calls per student. Rows with a null student id add calls but no students."""
    return {
        "qtd_alunos": F.count(student_col),
        "ticket_medio": avg(fee_col),
        # Sum as double: each enrolment with a placeholder id repeats all of that id's calls, risking integer overflow.
        "cr_unidade": float_ratio(
            sum_or_zero(col(calls_col).cast("double")), F.count(student_col)
        ),
    }


def category_counts(
    student_col: str, column: str, categories: Mapping[str, str]
) -> dict[str, Column]:
    """Count students per category. ``categories`` maps measure names to values of ``column``."""
    return {
        name: F.count(when(col(column) == value, col(student_col)))
        for name, value in categories.items()
    }


def category_shares(
    student_col: str, column: str, categories: Mapping[str, str]
) -> dict[str, Column]:
    """Return each category's fraction of the total student count."""
    counts = category_counts(student_col, column, categories)
    return {
        f"perc_{name}": float_ratio(count, F.count(student_col))
        for name, count in counts.items()
    }


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Divide the sum of one column by the sum of another."""
    return float_ratio(sum_or_zero(numerator), sum_or_zero(denominator))


def profile_measures() -> dict[str, Column]:
    """Return all twenty measures in report order. Despite its name, ``perc_ina`` is the *paid* share of instalments."""
    measures = group_kpis("alucod", "ticket_medio", "qtd_chamadas")
    for column, categories in (
        ("bolsa_aluno", FUNDING_CLASSES),
        ("fase_curso", COURSE_PHASES),
    ):
        measures |= category_counts("alucod", column, categories) | category_shares(
            "alucod", column, categories
        )
    return measures | {"perc_ina": ratio_of_sums("mens_adimplente", "mens_total")}
