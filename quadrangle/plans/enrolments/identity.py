"""Identity resolution for student ids linked directly or transitively by shared taxpayer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from quadrangle.catalog import job
from quadrangle.functions.text import clean_cpf
from quadrangle.operators.components import connected_components
from quadrangle.operators.grouping import grouped_measures
from quadrangle.operators.joins import lookup
from quadrangle.operators.rows import union_all
from quadrangle.session import materialize
from quadrangle.sources.extracts import read_extracts
from quadrangle.sources.schemas import CANDIDATE_EXTRACTS


def cluster_students(id_pairs: DataFrame) -> DataFrame:
    """Assign each student a cluster from ``(alucod, cpf)`` pairs, with the cluster's student and taxpayer id counts.

    Students who share a taxpayer id are linked to the smallest student id among them rather than pairwise, so the
    edge count grows linearly. The many students who share no taxpayer id are excluded from the graph.
    """
    student_cpfs = (
        id_pairs.filter(col("alucod").isNotNull())
        .select("alucod", clean_cpf(col("cpf")).cast("long").alias("cpf"))
        .distinct()
    )
    min_student_ids = grouped_measures(
        student_cpfs, ["cpf"], first_holder=F.min("alucod")
    )
    student_cpfs = materialize(
        lookup(student_cpfs, min_student_ids, ["cpf"]).select("alucod", "first_holder")
    )

    is_min_student_id = col("alucod") == col("first_holder")
    components = connected_components(student_cpfs.filter(~is_min_student_id)).toDF(
        "alucod", "component"
    )
    students = (
        student_cpfs.groupBy("alucod")
        .agg(count_if(is_min_student_id).alias("cpfs_held_first"))
        .join(components, "alucod", "left")
        .withColumn("component", coalesce("component", "alucod"))
    )
    clusters = grouped_measures(
        students,
        ["component"],
        cluster_id=F.min("alucod"),
        n_students=count("*"),
        n_cpfs=F.sum("cpfs_held_first"),
    )
    return lookup(students, clusters, ["component"]).select(
        "alucod", "cluster_id", "n_students", "n_cpfs"
    )


@job
def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student ids from all systems by shared taxpayer id to find returning students and conflicting records."""
    enrolments, *graduates = read_extracts(
        spark, data_dir, ["alunos", *CANDIDATE_EXTRACTS, "cadastradas"]
    )
    id_pairs = [
        enrolments.select("alucod", "alucpf_weon"),
        *(df.select("codigoaluno", "cpf") for df in graduates),
    ]
    return cluster_students(union_all(df.toDF("alucod", "cpf") for df in id_pairs))
