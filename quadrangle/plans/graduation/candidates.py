"""Read and conform graduation candidates from the on-campus and distance learning extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quadrangle.catalog import job
from quadrangle.functions.text import recode_values
from quadrangle.operators.rows import union_all
from quadrangle.sources.extracts import read_extracts
from quadrangle.sources.schemas import CANDIDATE_EXTRACTS, CANDIDATES_SCHEMA

# Course names as stored in the registry. The first value's leading space and misspelling match the registry.
COURSE_NAMES = {
    "ENFERMAGEM": " de ENGERMAGEM",
    "ENGENHARIA CIVIL": "de ENGENHARIA CIVIL",
    "ENGENHARIA DE COMPUTAÇÃO": "de ENGENHARIA DE COMPUTAÇÃO",
    "ENGENHARIA DE PRODUÇÃO": "de ENGENHARIA DE PRODUÇÃO",
}


def read_candidate_rows(
    spark: SparkSession, data_dir: str, extracts: Sequence[str] = CANDIDATE_EXTRACTS
) -> DataFrame:
    """Read and union the extracts on their 21 shared columns. Fails if an extract is missing any of them."""
    return union_all(read_extracts(spark, data_dir, extracts, CANDIDATES_SCHEMA))


def recode_courses(
    candidates: DataFrame, course_names: Mapping[str, str] = COURSE_NAMES
) -> DataFrame:
    """Map course names to the values used in the registry."""
    return candidates.withColumn("curso", recode_values(col("curso"), course_names))


def conform_candidates(
    candidates: DataFrame, course_names: Mapping[str, str] = COURSE_NAMES
) -> DataFrame:
    """Drop exact duplicates and recode course names. The registration number (``ra``) may still be non-unique."""
    return recode_courses(candidates.distinct(), course_names)


@job
def graduation_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    extracts: Sequence[str] = CANDIDATE_EXTRACTS,
    course_names: Mapping[str, str] = COURSE_NAMES,
) -> DataFrame:
    """Return the deduplicated graduation candidates with the registry's course names."""
    return conform_candidates(
        read_candidate_rows(spark, data_dir, extracts), course_names
    )


@job
def candidate_extract_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw candidate extracts, keeping all columns and tagging each row with its ``source_extract``."""
    extracts = zip(
        CANDIDATE_EXTRACTS, read_extracts(spark, data_dir, CANDIDATE_EXTRACTS)
    )
    return union_all(
        df.select(lit(name).alias("source_extract"), "*") for name, df in extracts
    )
