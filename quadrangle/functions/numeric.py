"""Safe arithmetic helpers that never raise and treat NaN as a missing value."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, try_divide, when

COMPARISON_DECIMALS = 6


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return nanvl(value.cast("double"), lit(None).cast("double"))


def fill_missing(value: Column, default: float = 0.0) -> Column:
    """Replace null and NaN with ``default``."""
    return coalesce(nan_to_null(value), lit(default))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def float_ratio(numerator: Column, denominator: Column) -> Column:
    """Perform true division, returning infinity with the sign of x for x/0 and null for 0/0."""
    return nan_to_null(
        when(denominator == 0, numerator * math.inf).otherwise(
            try_divide(numerator, denominator)
        )
    )


def is_finite(value: Column) -> Column:
    """Return true for finite values and false for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def round_for_comparison(value: Column) -> Column:
    """Round a computed value so that floating-point summation order cannot break ties."""
    return rint(value * 10**COMPARISON_DECIMALS) / 10**COMPARISON_DECIMALS


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
