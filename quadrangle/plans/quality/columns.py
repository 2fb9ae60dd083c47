"""Exact profiling of every column of a table in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from quadrangle.catalog import job
from quadrangle.functions.numeric import nan_to_null, sum_or_zero
from quadrangle.operators.rows import literal_table, union_all
from quadrangle.sources.extracts import read_extracts
from quadrangle.sources.schemas import STUDY_EXTRACTS

# All columns are unpivoted into one table, with each value stored in the slot (column) for its data type.
_SLOT_TYPES = {
    "whole": "bigint",
    "real": "double",
    "moment": "timestamp_ntz",
    "text": "string",
}


def _to_cell_struct(column_no: int, field: StructField) -> Column:
    value, target_slot = col(field.name), "text"
    if isinstance(field.dataType, IntegralType):
        target_slot = "whole"
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        value, target_slot = nan_to_null(value), "real"
    elif isinstance(field.dataType, TimestampNTZType):
        target_slot = "moment"
    slots = (
        (value if slot == target_slot else lit(None)).cast(dtype).alias(slot)
        for slot, dtype in _SLOT_TYPES.items()
    )
    return struct(lit(column_no).alias("column_no"), *slots)


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls (including NaN), blanks, distinct values and occurrences of the mode for each column."""
    cells = df.select(
        inline(
            array(
                *(
                    _to_cell_struct(column_no, field)
                    for column_no, field in enumerate(df.schema)
                )
            )
        )
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts = ((column_no, 0) for column_no in range(len(df.columns)))
    placeholders = literal_table(df.sparkSession, zero_counts, "column_no int, n long")
    value_counts = union_all(
        [
            cells.groupBy("column_no", *_SLOT_TYPES).agg(count("*").alias("n")),
            placeholders,
        ]
    )
    n = col("n")
    has_value = greatest(*(col(slot).isNotNull() for slot in _SLOT_TYPES))
    return value_counts.groupBy(
        get(lit(df.columns), "column_no").alias("column_name")
    ).agg(
        F.sum(n).alias("n_rows"),
        sum_or_zero(when(~has_value, n)).alias("n_null"),
        sum_or_zero(when(trim("text") == "", n)).alias("n_blank"),
        count_if(has_value).alias("n_distinct"),
        F.max(when(has_value, n).otherwise(0)).alias("n_top"),
    )


@job
def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the study's six sources for nulls, blanks, distinct values and skew."""
    tables = zip(STUDY_EXTRACTS, read_extracts(spark, data_dir, STUDY_EXTRACTS))
    return union_all(
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables
    )
