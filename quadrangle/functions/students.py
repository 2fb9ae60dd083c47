"""Rules that classify an enrolment by scholarship, course phase and funding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from quadrangle.functions.numeric import round_for_comparison, float_ratio

# Scholarship statuses: the fee is fully covered, or the student pays at least part of it.
FULL_SCHOLARSHIP = "100%Bolsista"
PAYING = "Pagante"

# Funding classes and course phases, keyed by the name of their count column in the report.
FUNDING_CLASSES = {
    "bolsista": "100%BOLSISTA",
    "fies": "FIES",
    "pep": "PEP",
    "pagante": "PAGANTE",
}
COURSE_PHASES = {
    "calouro": "CALOURO",
    "veterano": "VETERANO",
    "formando": "FORMANDO",
    "formado": "FORMADO",
}

# Inclusive course progress thresholds for classifying a student as new or graduating.
NEW_STUDENT_MAX_PROGRESS = 0.2
GRADUATING_MIN_PROGRESS = 0.8


def scholarship_class(percent: Column) -> Column:
    """Classify an enrolment as full scholarship or paying. A null percentage is treated as paying."""
    return when(round_for_comparison(percent) >= 100, FULL_SCHOLARSHIP).otherwise(
        PAYING
    )


def course_phase(stage: Column, duration: Column) -> Column:
    """Classify course progress as graduated, graduating, new or mid-course. Null progress defaults to mid-course."""
    progress = float_ratio(stage, duration)
    return (
        when(progress > 1, COURSE_PHASES["formado"])
        .when(progress >= GRADUATING_MIN_PROGRESS, COURSE_PHASES["formando"])
        .when(progress <= NEW_STUDENT_MAX_PROGRESS, COURSE_PHASES["calouro"])
        .otherwise(COURSE_PHASES["veterano"])
    )


def funding_class(scholarship: Column, funding: Column) -> Column:
    """Classify the funding source. A full scholarship takes precedence over a FIES loan or any PEP plan."""
    return (
        when(scholarship == FULL_SCHOLARSHIP, FUNDING_CLASSES["bolsista"])
        .when(funding == "FIES", FUNDING_CLASSES["fies"])
        .when(funding.startswith("PEP"), FUNDING_CLASSES["pep"])
        .otherwise(FUNDING_CLASSES["pagante"])
    )
