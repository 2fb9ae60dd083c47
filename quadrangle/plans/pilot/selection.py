"""Selection of pilot campuses representative of the network, and of matched controls for pilot enrolments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from quadrangle.catalog import job
from quadrangle.functions.billing import PAID_UP
from quadrangle.functions.measures import CATEGORIES, SHARES
from quadrangle.functions.numeric import COMPARISON_DECIMALS, flag
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import lookup, hint_shuffle_join
from quadrangle.operators.sliced import (
    SlicedWindow,
    max_before,
    min_after,
    with_position,
)
from quadrangle.plans.enrolments.master import enrolments_with_campus
from quadrangle.plans.study.inputs import DUE_MONTH, PILOT_CAMPUSES, SEMESTER
from quadrangle.plans.study.portfolios import in_pilot
from quadrangle.plans.study.profiles import (
    CAMPUS_KEY,
    profile_students,
    load_students_for_profiling,
)
from quadrangle.session import materialize
from quadrangle.sources.schemas import ENROLMENT_KEY

# A control has the same course, course phase and funding class as its pilot enrolment.
STRATUM_COLUMNS = ["espcod", "fase_curso", "bolsa_aluno"]
CONTROL_KEY = ["control_alucod", "espcod"]


def compute_campus_mixes(
    spark: SparkSession, data_dir: str, due_month: int
) -> DataFrame:
    """Return the funding and phase counts and shares of each campus that has students, materialized for reuse."""
    campuses = profile_students(
        load_students_for_profiling(spark, data_dir, due_month), CAMPUS_KEY
    )
    return materialize(
        campuses.filter(col("qtd_alunos") > 0).select(
            *CAMPUS_KEY, "qtd_alunos", *CATEGORIES, *SHARES
        )
    )


@job
def pilot_campus_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    due_month: int = DUE_MONTH,
    pilot_campuses: Sequence[str] = PILOT_CAMPUSES,
) -> DataFrame:
    """Rank campuses, most representative first, by the L1 distance between their eight shares and the network's."""
    campuses = compute_campus_mixes(spark, data_dir, due_month)
    network_shares = campuses.agg(
        *(F.sum(category) / F.sum("qtd_alunos") for category in CATEGORIES)
    ).first()
    distance = sum(
        F.abs(col(share) - network_share)
        for share, network_share in zip(SHARES, network_shares)
    )
    scored = campuses.select(
        *CAMPUS_KEY,
        "qtd_alunos",
        distance.alias("mix_distance"),
        F.round(distance, 9).alias("order"),
    )
    return with_position(scored, [], ["order", *CAMPUS_KEY]).select(
        *CAMPUS_KEY,
        "qtd_alunos",
        "mix_distance",
        (col("position") + 1).cast("int").alias("typical_rank"),
        flag(in_pilot(pilot_campuses)).alias("flag_unidade_alvo"),
    )


def match_controls(enrolments: DataFrame, is_pilot: Column) -> DataFrame:
    """Match each pilot enrolment to the non-pilot enrolment in the same stratum with the nearest mean fee.

    Distinct fees are sorted within each stratum, so only the nearest controls at, below and above a fee are compared.
    """
    fee = col("ticket_medio").try_cast(f"decimal(37, {COMPARISON_DECIMALS})")
    enrolment_fees = materialize(
        enrolments.select(
            "alucod",
            *CAMPUS_KEY,
            *STRATUM_COLUMNS,
            fee.alias("fee"),
            is_pilot.alias("is_pilot"),
        )
    )

    def with_fee_gap(control: Column) -> Column:
        gap = F.abs(control["fee"] - col("fee")).alias("gap")
        return when(
            control.isNotNull(),
            struct(
                gap, *(control[name].alias(name) for name in ("alucod", *CAMPUS_KEY))
            ),
        )

    controls_by_fee = (
        enrolment_fees.filter(col("fee").isNotNull())
        .groupBy(*STRATUM_COLUMNS, "fee")
        .agg(
            F.min(when(~col("is_pilot"), struct("fee", "alucod", *CAMPUS_KEY))).alias(
                "level"
            )
        )
    )
    nearest = (
        SlicedWindow(STRATUM_COLUMNS, ["fee"])
        .apply(
            controls_by_fee,
            below=max_before(col("level")),
            above=min_after(col("level")),
        )
        .withColumn(
            "best",
            least(
                *(
                    with_fee_gap(col(candidate))
                    for candidate in ("below", "level", "above")
                )
            ),
        )
    )
    return lookup(
        enrolment_fees.filter(col("is_pilot")),
        hint_shuffle_join(nearest),
        [*STRATUM_COLUMNS, "fee"],
    ).select(
        *ENROLMENT_KEY,
        *CAMPUS_KEY,
        col("best.alucod").alias("control_alucod"),
        col("best.unidade_mkt").alias("control_unidade_mkt"),
        col("best.gap").cast("double").alias("ticket_gap"),
    )


def join_pair_values(
    matches: DataFrame,
    values: DataFrame,
    pilot_cols: Sequence[str],
    control_cols: Sequence[str],
) -> DataFrame:
    """Join ``values`` to both sides of each pair as ``pilot_cols`` and ``control_cols``, dropping unmatched rows."""
    pairs = matches.join(
        hint_shuffle_join(values.toDF(*ENROLMENT_KEY, *pilot_cols)), ENROLMENT_KEY
    )
    return lookup(
        pairs,
        hint_shuffle_join(values.toDF(*CONTROL_KEY, *control_cols)),
        CONTROL_KEY,
        "inner",
    )


@job
def pilot_matched_controls(
    spark: SparkSession,
    data_dir: str,
    *,
    pilot_campuses: Sequence[str] = PILOT_CAMPUSES,
    due_month: int = DUE_MONTH,
    semester: str = SEMESTER,
) -> DataFrame:
    """Match each pilot enrolment to a non-pilot control with the same course, phase and funding and the nearest fee."""
    return match_controls(
        enrolments_with_campus(spark, data_dir, due_month, semester),
        in_pilot(pilot_campuses),
    )


@job
def pilot_control_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    pilot_campuses: Sequence[str] = PILOT_CAMPUSES,
    due_month: int = DUE_MONTH,
    semester: str = SEMESTER,
) -> DataFrame:
    """Check covariate balance between each pilot campus and its controls on calls, fee, engagement and paid-up status.

    Reports the standardised mean difference. Before the pilot, a magnitude above about 0.1 indicates poor balance.
    """
    enrolments = materialize(
        enrolments_with_campus(spark, data_dir, due_month, semester)
    )
    measures = {
        "calls": col("qtd_chamadas"),
        "fee": col("ticket_medio"),
        "engagement": col("engajamento_academico"),
        "paid_up": col("sit_fin") == PAID_UP,
    }
    values = enrolments.select(
        *ENROLMENT_KEY,
        array(*(measure.cast("double") for measure in measures.values())),
    )
    paired_measures = (
        join_pair_values(
            match_controls(enrolments, in_pilot(pilot_campuses)),
            values,
            ["pilot"],
            ["control"],
        )
        .withColumn("measure", lit(list(measures)))
        .select(*CAMPUS_KEY, inline(arrays_zip("measure", "pilot", "control")))
    )
    pooled_stddev = sqrt((var_samp("pilot") + var_samp("control")) / 2)
    return grouped_measures(
        paired_measures.dropna(),
        [*CAMPUS_KEY, "measure"],
        n_pairs=count("*"),
        pilot_mean=avg("pilot"),
        control_mean=avg("control"),
        standardised_difference=try_divide(
            avg("pilot") - avg("control"), pooled_stddev
        ),
    )
