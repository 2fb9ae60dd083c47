"""Detect duplicate candidates: conflicting rows for one registration number, or one person with two numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    concat_ws,
    count,
    dense_rank,
    greatest,
    least,
    lit,
    trim,
    upper,
    when,
    xxhash64,
)

from quadrangle.catalog import job
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import (
    flag_matched,
    semi_join,
    many_to_many_join,
    anti_join,
)
from quadrangle.operators.rows import union_all
from quadrangle.operators.similarity import find_similar_text_pairs
from quadrangle.plans.graduation.candidates import read_candidate_rows
from quadrangle.session import materialize
from quadrangle.sources.extracts import read_extract
from quadrangle.sources.schemas import CANDIDATES_SCHEMA

CLASS_KEYS = ["codempresa", "codigocurso"]
DETAIL_COLUMNS = sorted(name for name in CANDIDATES_SCHEMA.names if name != "ra")
# Skew threshold: the maximum number of rows per registration number to process in a single task.
CROWDED_NUMBER = 1_000


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that checks whether a column has multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)


def _compare_versions(rows: DataFrame, n_versions: Column) -> DataFrame:
    """Return one row per registration number, with its version count and the columns that differ."""
    differing_columns = concat_ws(
        ",", *(when(_has_multiple_values(name), name) for name in DETAIL_COLUMNS)
    )
    return grouped_measures(
        rows, ["ra"], n_versions=n_versions, differing_columns=differing_columns
    )


def _ordinary_numbers(rows: DataFrame) -> DataFrame:
    """Compare versions of repeated, non-skewed keys in one shuffle and sort. Exact duplicates share a version."""
    window = Window.partitionBy("ra").orderBy(*DETAIL_COLUMNS)
    n_rows = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    duplicates = rows.withColumns(
        {"version": dense_rank().over(window), "n_rows": n_rows}
    ).filter(col("n_rows") > 1)
    return _compare_versions(duplicates, F.max("version").cast("long"))


def _compare_skewed_keys(rows: DataFrame) -> DataFrame:
    """Deduplicate and compare versions across all tasks, without shuffling all rows of a key to one partition."""
    return _compare_versions(rows.distinct(), count("*"))


def _is_mostly_duplicates(rows: DataFrame) -> bool:
    """Estimate whether most rows are duplicates. If so, deduplicating first moves fewer rows despite two shuffles."""
    n_versions = approx_count_distinct(xxhash64("ra", *DETAIL_COLUMNS))
    return rows.dropna(subset="ra").agg(count("*") > 2 * n_versions).first()[0]


@job
def candidate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registration numbers with conflicting versions and list the columns that differ.

    Rows are first counted per key to detect skewed keys, such as placeholders, with too many rows for one task.
    """
    rows = read_candidate_rows(spark, data_dir)
    observation = Observation()
    key_counts = grouped_measures(rows, ["ra"], n_rows=count("*")).observe(
        observation, avg("n_rows").alias("mean_rows")
    )
    skewed_keys = materialize(key_counts.filter(col("n_rows") > CROWDED_NUMBER))
    # At a mean of two rows per key or fewer, duplicates cannot be the majority, so skip the scan for the estimate.
    if (observation.get["mean_rows"] or 0) > 2 and _is_mostly_duplicates(rows):
        versions = _compare_skewed_keys(rows)
    elif skewed_keys.isEmpty():
        versions = _ordinary_numbers(rows)
    else:
        non_skewed_versions = _ordinary_numbers(anti_join(rows, skewed_keys, ["ra"]))
        versions = union_all(
            [
                non_skewed_versions,
                _compare_skewed_keys(semi_join(rows, skewed_keys, ["ra"])),
            ]
        )
    registry = read_extract(spark, data_dir, "cadastradas")
    return flag_matched(
        versions.filter(col("n_versions") > 1), registry, ["ra"], "is_registered"
    )


def find_similar_names(rows: DataFrame, max_edits: int) -> DataFrame:
    """Find registration number pairs in the same campus and course with names within edit distance ``max_edits``.

    Distinct names are matched first. Only names with a fuzzy match or multiple numbers are expanded into pairs.
    """
    normalized_names = materialize(
        rows.select(*CLASS_KEYS, upper(trim("nome")).alias("name"), "ra")
        .dropna()
        .filter(col("name") != "")
        .distinct()
    )
    exact_matches = (
        normalized_names.groupBy(*CLASS_KEYS, "name")
        .count()
        .filter(col("count") > 1)
        .select(
            *CLASS_KEYS,
            col("name").alias("text_a"),
            col("name").alias("text_b"),
            lit(0).alias("n_edits"),
        )
    )
    pairs = find_similar_text_pairs(
        normalized_names, CLASS_KEYS, "name", max_edits
    ).unionByName(exact_matches)
    for side in ("a", "b"):
        pairs = many_to_many_join(
            normalized_names.toDF(*CLASS_KEYS, f"text_{side}", side),
            pairs,
            [*CLASS_KEYS, f"text_{side}"],
        )
    return (
        pairs.filter(col("a") != col("b"))
        .groupBy(least("a", "b").alias("ra_a"), greatest("a", "b").alias("ra_b"))
        .agg(F.min("n_edits").alias("n_edits"))
    )


@job
def candidate_name_duplicates(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate candidates: different registration numbers, same campus and course, similar names."""
    return find_similar_names(read_candidate_rows(spark, data_dir), max_edits)
