"""The six inputs of the campus study, and its default settings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quadrangle.sources.extracts import read_extracts
from quadrangle.sources.schemas import STUDY_EXTRACTS

DUE_MONTH = 7
SEMESTER = "2020.1"
PILOT_CAMPUSES = ("[Alvorim] - TAQUIRELA/SP", "[Brisalto] - MORAVINTA/MG")
CONSULTANTS = 3
SEED = 42


class StudyInputs(NamedTuple):
    """The study's source tables, each conformed to its declared schema."""

    enrolments: DataFrame
    calls: DataFrame
    grants: DataFrame
    billing: DataFrame
    campuses: DataFrame
    engagement: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StudyInputs:
        """Read the six extracts, raising ``MissingColumnsError`` if any lacks a declared column."""
        return cls(*read_extracts(spark, data_dir, STUDY_EXTRACTS))
