"""Tests for the campus study: hand-computed results, job options and restart recovery."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from quadrangle.catalog import plain_sql
from quadrangle.plans.enrolments.refresh import (
    IncrementalMaster,
    enrolment_master_refresh,
)
from quadrangle.plans.study.consolidation import (
    consolidate_students,
    student_consolidation,
)
from quadrangle.plans.study.exploration import engagement_student_lookup
from quadrangle.plans.study.inputs import StudyInputs
from quadrangle.plans.study.profiles import campus_profile
from quadrangle.plans.study.run import campus_study_run
from quadrangle.sources.extracts import MissingColumnsError
from tests.messy import generate_messy_extracts
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_rows,
    assert_same_table,
    append_extract_file,
    drop_column,
    final_plan,
    run_sql,
    stopped_before_writing,
    write_extracts,
)

SAVED_OUTPUTS = {
    "alunos_consolidado": "student_consolidation",
    "unidades_tipo": "campus_profile",
    "alunos_alvo": "pilot_student_assignment",
    "carteira": "consultant_portfolio_profile",
    "formados": "graduated_students_export",
}


def make_rows(columns, rows):
    return [dict(zip(columns.split(), row)) | {"espcod": 101} for row in rows]


@pytest.fixture
def small_study(tmp_path):
    """Write a small set of study extracts.

    Student 1 has grants in two semesters, 2 has tied funding types, 3 has no matching campus
    and 4 has a blank taxpayer ID.
    """
    return write_extracts(
        tmp_path / "in",
        alunos=make_rows(
            "alucod alucpf_weon iunicodempresa etapa_turma espduracao",
            [
                (1, "01", 1, 2, 10),
                (2, None, 1, 9, 8),
                (3, "03", 9, 5, 10),
                (4, "", 1, 1, 8),
                (None, "01", None, 1, 8),
            ],
        ),
        chamadas=[
            {"contact_identifier": caller}
            for caller in ("01", "01", "01", "1", "", None)
        ],
        convenio=make_rows(
            "alucod semestre_bolsa cmepercentual menmes",
            [
                (1, "2020.1", 50.0, 1),
                (1, "2020.1", 50.0, 1),
                (1, "2020.1", 100.0, 2),
                (1, "2019.2", 30.0, 8),
            ],
        ),
        sit_financeira=make_rows(
            "alucod bolsa_prioridade tempo_pagamento mes_venc valor_mens",
            [
                (1, "FIES", "Isento", 7, 100.0),
                (1, "FIES", "Em aberto", 7, None),
                (1, "PEP30", "Isento", 7, 40.0),
                (1, "PEP30", "Isento", 6, 900.0),
                (2, "FIES", "Isento", 7, 70.0),
                (2, "PEP30", "Isento", 7, 70.0),
            ],
        ),
        unidades=[
            {"iunicodempresa": 1, "unidade_mkt": "Centro"},
            {"unidade_mkt": "Sem código"},
        ],
        engajamento=[
            {
                "alucod": student,
                "cod_curso": "101",
                "presencial_ead": "Presencial",
                "aluno_ativo": 1,
            }
            for student in (1, 2, 2)
        ],
    )


def test_consolidation_returns_expected_rows(spark, small_study):
    columns = "alucod qtd_chamadas percentual_bolsa ticket_medio unidade_mkt aluno_ativo bolsa_aluno".split()
    assert_rows(
        student_consolidation(spark, small_study).select(columns),
        [
            (1, 3, 100.0, 50.0, "Centro", 1, "100%BOLSISTA"),
            (1, 3, 30.0, 50.0, "Centro", 1, "FIES"),
            (2, None, None, None, "Centro", None, "PAGANTE"),
            (3, None, None, None, None, None, "PAGANTE"),
            (None, 3, None, None, "Sem código", None, "PAGANTE"),
        ],
    )


def test_campus_profile_returns_expected_rows(spark, small_study):
    third = 1 / 3
    assert_rows(
        campus_profile(spark, small_study),
        [
            (
                "Centro",
                3,
                50.0,
                2.0,
                1,
                1,
                0,
                1,
                third,
                third,
                0.0,
                third,
                2,
                0,
                0,
                1,
                2 * third,
                0.0,
                0.0,
                third,
                0.5,
            ),
            (
                "Sem código",
                0,
                None,
                math.inf,
                *[0] * 4,
                *[None] * 4,
                *[0] * 4,
                *[None] * 5,
            ),
        ],
    )


def test_semester_and_due_month_are_configurable(spark, small_study):
    students = student_consolidation(spark, small_study, semester="2019.2", due_month=6)
    first_student = students.filter("alucod = 1").select(
        "percentual_bolsa", "ticket_medio", "bolsa_aluno"
    )
    assert_rows(first_student, [(30.0, 900.0, "PEP")])


@pytest.mark.parametrize(("student", "n_rows"), [(1, 1), (2, 0), (99, 0)])
def test_student_lookup_filters_by_id_with_predicate_pushdown(
    spark, small_study, student, n_rows
):
    result = engagement_student_lookup(spark, small_study, student=student)
    assert result.count() == n_rows
    assert f"EqualTo(alucod,{student})" in final_plan(result)


def test_student_lookup_returns_no_rows_for_null_id(spark, small_study):
    assert engagement_student_lookup(spark, small_study, student=None).isEmpty()


def test_study_raises_on_missing_column(spark, small_study):
    drop_column(small_study, "convenio", "menmes")
    with pytest.raises(
        MissingColumnsError, match="convenio.parquet lacks the column.s. menmes"
    ):
        campus_study_run(spark, small_study)


def test_restart_resumes_without_sources_and_rerun_reloads_them(
    spark, messy_dir, tmp_path
):
    data_dir = write_extracts(tmp_path / "in", **generate_messy_extracts())
    output_dir = f"{tmp_path}/out"
    for table in ("alunos_consolidado", "carteira"):
        with stopped_before_writing(table):
            campus_study_run(spark, data_dir, output_dir=output_dir)

    write_extracts(tmp_path / "in")
    totals = campus_study_run(spark, data_dir, output_dir=output_dir)
    assert_same_table(totals, run_sql(plain_sql("campus_study_run"), messy_dir))
    for output, job in SAVED_OUTPUTS.items():
        assert_same_table(
            spark.read.parquet(f"{output_dir}/{output}"),
            run_sql(plain_sql(job), messy_dir),
        )

    assert_rows(
        campus_study_run(spark, data_dir, output_dir=output_dir),
        [(name, 0, 0) for name in SAVED_OUTPUTS],
    )


def test_consolidation_joins_split_skewed_partitions(spark, test_data, configure):
    configure(SKEW_JOIN_SETTINGS)
    inputs = StudyInputs.read(spark, str(test_data / "sf0.01"))
    [hot_key_row] = inputs.enrolments.dropna().filter(col("alucpf_weon") != "").take(1)
    literal_columns = {name: lit(value) for name, value in hot_key_row.asDict().items()}
    skewed_rows = spark.range(60_000, numPartitions=8).withColumns(literal_columns)
    enrolments = inputs.enrolments.unionByName(
        skewed_rows.withColumn("etapa_turma", xxhash64("id")).drop("id")
    )
    plan = final_plan(consolidate_students(inputs._replace(enrolments=enrolments)))
    assert plan.count("skew=true") == plan.count("LeftOuter") == 3


def test_refresh_loses_no_rows_when_one_source_arrives_late(spark, messy_dir, tmp_path):
    no_calls_dir = write_extracts(
        tmp_path / "in", **generate_messy_extracts() | {"chamadas": []}
    )
    for data_dir in (no_calls_dir, messy_dir):
        enrolment_master_refresh(
            spark,
            data_dir,
            first_cutoff=datetime(2020, 1, 1),
            output_dir=f"{tmp_path}/out",
        )
    master = IncrementalMaster(spark, f"{tmp_path}/out").master.read()
    assert_same_table(master, run_sql(plain_sql("enrolment_master"), messy_dir))


def test_incremental_refresh_matches_full_rebuild_after_interruption(
    spark, messy_dir, tmp_path
):
    def refresh(cutoff=None):
        return enrolment_master_refresh(
            spark,
            messy_dir,
            first_cutoff=datetime(2020, 3, 6),
            cutoff=cutoff,
            output_dir=str(tmp_path),
        )

    refresh(datetime(2020, 3, 10))
    with stopped_before_writing("enrolments"):
        refresh(datetime(2020, 7, 18))
    assert not refresh().isEmpty()
    assert refresh().isEmpty()
    master = IncrementalMaster(spark, str(tmp_path)).master.read()
    assert_same_table(master, run_sql(plain_sql("enrolment_master"), messy_dir))


def test_refresh_handles_partial_loads_and_skips_processed_files(spark, tmp_path):
    def append_billing_line(payment_status, load_day):
        line = {
            "bolsa_prioridade": "FIES",
            "mes_venc": 7,
            "loaded_at": datetime(2020, 7, load_day),
        }
        append_extract_file(
            tmp_path / "in",
            "sit_financeira",
            [enrolment | line | {"tempo_pagamento": payment_status}],
        )

    def refresh():
        changes = enrolment_master_refresh(
            spark, f"{tmp_path}/in", output_dir=f"{tmp_path}/out"
        )
        return [row.sit_fin_after for row in changes.collect()]

    enrolment = {"alucod": 1, "espcod": 101}
    for name in (
        "alunos",
        "chamadas",
        "convenio",
        "sit_financeira",
        "unidades",
        "engajamento",
    ):
        append_extract_file(
            tmp_path / "in", name, [enrolment] if name == "alunos" else []
        )
    append_billing_line("Isento", 25)
    assert refresh() == ["Adimplente"]

    # Overwrite the processed file with zeros, preserving its size, so that any rescan fails.
    processed_file = tmp_path / "in/sit_financeira.parquet/part-2.parquet"
    processed_file.write_bytes(bytes(processed_file.stat().st_size))
    append_billing_line("Em aberto", 25)
    append_billing_line("Em aberto", 1)
    assert (refresh(), refresh()) == (["Parcialmente inadimplente"], [])
    assert_rows(
        IncrementalMaster(spark, f"{tmp_path}/out").totals.read().select("mens_total"),
        [(3,)],
    )
