"""Raking weights that adjust each campus to the network's student mix, so that campuses are comparable."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quadrangle.catalog import job
from quadrangle.functions.billing import NOT_BILLED
from quadrangle.plans.enrolments.master import TRAITS, enrolments_with_campus
from quadrangle.plans.study.inputs import DUE_MONTH, SEMESTER
from quadrangle.plans.study.profiles import CAMPUS_KEY
from quadrangle.session import materialize
from quadrangle.sources.schemas import DOUBLE, build_schema


def fit_raking_weights(enrolments: DataFrame, sweeps: int) -> DataFrame:
    """Fit one weight per campus and combination of traits by iterative proportional fitting.

    Each trait has at most four values, so each campus, like the whole network, aggregates to at most 64 cells.
    Campuses are independent, so each runs all its iterations in a single task with no shuffles between them.
    """
    cells = materialize(
        enrolments.groupBy(*CAMPUS_KEY, *TRAITS).agg(count("*").alias("n_enrolments"))
    )
    network_counts = (
        cells.groupBy(*TRAITS).agg(F.sum("n_enrolments").alias("n")).toPandas()
    )
    network_shares = {
        trait: network_counts.groupby(trait)["n"].sum() / network_counts["n"].sum()
        for trait in TRAITS
    }

    def rake_campus(campus_cells: pd.DataFrame) -> pd.DataFrame:
        campus_cells = campus_cells.sort_values(TRAITS)
        cell_counts = campus_cells["n_enrolments"].to_numpy()
        margins = []
        for trait in TRAITS:
            codes, categories = pd.factorize(campus_cells[trait])
            margins.append(
                (
                    codes,
                    network_shares[trait][categories].to_numpy() * cell_counts.sum(),
                )
            )
        weights = np.ones(len(campus_cells))
        for codes, targets in margins * sweeps:
            weights *= (targets / np.bincount(codes, weights * cell_counts))[codes]
        return campus_cells.assign(raking_weight=weights)

    return cells.groupBy(*CAMPUS_KEY).applyInPandas(
        rake_campus, build_schema(*cells.schema, raking_weight=DOUBLE)
    )


@job
def campus_raking_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    sweeps: int = 20,
    due_month: int = DUE_MONTH,
    semester: str = SEMESTER,
) -> DataFrame:
    """Weight each campus's enrolments to the network's shares of course phase, funding and payment status."""
    return fit_raking_weights(
        enrolments_with_campus(spark, data_dir, due_month, semester).fillna(
            {"sit_fin": NOT_BILLED}
        ),
        sweeps,
    )
