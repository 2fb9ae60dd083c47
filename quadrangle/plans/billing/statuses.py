"""Month-to-month payment status transitions of enrolments, and forecasts based on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    sequence,
    transform,
    try_divide,
)

from quadrangle.catalog import job
from quadrangle.functions.billing import NOT_BILLED, STATUSES, financial_status
from quadrangle.plans.billing.arrears import select_instalments
from quadrangle.plans.study.inputs import DUE_MONTH
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.schemas import ENROLMENT_KEY

DECEMBER = 12


def status_transitions(billing: DataFrame, last_month: int) -> DataFrame:
    """Return each enrolment's current and next-month status for every billed month up to ``last_month``.

    Months with paid and unpaid lines are aggregated into two bitmasks, so a single shuffle of one narrow
    row per enrolment replaces a sort or a self-join. Months after ``last_month`` are ignored.
    """
    if not 1 <= last_month <= DECEMBER:
        raise ValueError(f"a month runs from 1 to {DECEMBER}, unlike {last_month}")

    def get_status(month: Column) -> Column:
        any_paid, any_unpaid = (
            bit_get(bitmask_col, month) for bitmask_col in ("paid", "unpaid")
        )
        return financial_status(any_paid, any_paid + any_unpaid, unbilled=NOT_BILLED)

    month = col("mes_venc")
    return (
        select_instalments(billing)
        .filter(month.between(1, last_month))
        .groupBy(*ENROLMENT_KEY)
        .agg(
            *(
                expr(f"bit_or(shiftleft({flag}, mes_venc))").alias(flag)
                for flag in ("paid", "unpaid")
            )
        )
        .withColumn("mes_venc", explode(sequence(lit(1), lit(last_month))))
        .select(
            *ENROLMENT_KEY,
            month,
            get_status(month).alias("from_status"),
            get_status(month + 1).alias("to_status"),
        )
        .filter(col("from_status") != NOT_BILLED)
    )


@job
def billing_status_transitions(
    spark: SparkSession, data_dir: str, *, last_month: int = DUE_MONTH
) -> DataFrame:
    """Count enrolments per payment status transition between consecutive due months."""
    from_status_window = Window.partitionBy("mes_venc", "from_status")
    return (
        status_transitions(read_extract(spark, data_dir, "sit_financeira"), last_month)
        .filter(col("mes_venc") < last_month)
        .groupBy("mes_venc", "from_status", "to_status")
        .agg(count("*").alias("n_enrolments"))
        .withColumn(
            "move_share",
            col("n_enrolments") / F.sum("n_enrolments").over(from_status_window),
        )
    )


def _project_next_month(expected: Column, _month: Column) -> Column:
    """Apply the course's transition matrix (``chances``) to get next month's expected enrolments per status."""

    def sum_inflows(inbound_probs: Column) -> Column:
        return sum(expected[src] * inbound_probs[src] for src in range(len(STATUSES)))

    return transform("chances", sum_inflows)


@job
def arrears_outlook(
    spark: SparkSession, data_dir: str, *, last_month: int = DUE_MONTH
) -> DataFrame:
    """Forecast each course's payment statuses through December with a Markov chain fitted to its past transitions.

    A status with no observed outgoing transitions in the course is treated as an absorbing state.
    """
    month = col("mes_venc")
    from_status = col("from_status")

    def estimate_probability(src: str, dst: str) -> Column:
        is_outgoing = (month < last_month) & (from_status == src)
        observed_rate = try_divide(
            count_if(is_outgoing & (col("to_status") == dst)), count_if(is_outgoing)
        )
        return coalesce(observed_rate, lit(float(src == dst)))

    courses = (
        status_transitions(read_extract(spark, data_dir, "sit_financeira"), last_month)
        .groupBy("espcod")
        .agg(
            array(
                *(
                    count_if((month == last_month) & (from_status == status))
                    for status in STATUSES
                )
            ).alias("now"),
            array(
                *(
                    array(*(estimate_probability(src, dst) for src in STATUSES))
                    for dst in STATUSES
                )
            ).alias("chances"),
        )
        .filter(array_max("now") > 0)
    )
    forecast_months = lit(list(range(last_month + 1, DECEMBER + 1))).cast("array<int>")
    expected = aggregate(
        sequence(lit(last_month + 1), month),
        col("now").cast("array<double>"),
        _project_next_month,
    )
    return (
        courses.withColumn("mes_venc", explode(forecast_months))
        .select(
            "espcod", month, explode(map_from_arrays(lit(list(STATUSES)), expected))
        )
        .toDF("espcod", "mes_venc", "sit_fin", "expected_enrolments")
    )
