"""Tests for audits, funnels and profiles against hand-computed results, covering nulls, duplicates and ties."""

import json
import math
import re
from datetime import date, datetime

import pytest

from quadrangle.catalog import all_jobs
from quadrangle.plans.graduation import duplicates
from tests.support import assert_rows, final_plan, sorted_rows, write_extracts


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named job on extracts given as ``{name: rows}``."""
    return lambda name, extracts, **options: all_jobs()[name](
        spark, write_extracts(tmp_path, **extracts), **options
    )


def rows(columns, *values, **defaults):
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def make_on_campus_rows(columns, *values):
    return rows(columns, *values, cod_curso="101", presencial_ead="Presencial")


def calls(*callers):
    return [{"contact_identifier": caller} for caller in callers]


def pages(*responses):
    """Build the API pages extract from (fetch_id, day, status, total_count, records) tuples."""
    values = [
        (
            page_id,
            fetch_id,
            datetime(2020, 8, day),
            status,
            total_count,
            json.dumps({"result": records}),
        )
        for page_id, (fetch_id, day, status, total_count, records) in enumerate(
            responses
        )
    ]
    return {
        "colacao_paginas": rows(
            "page_id fetch_id fetched_at http_status total_count body", *values
        )
    }


# Campus P has two new students, Q two new and one mid-course, and R one past the final term.
# Student 7 has no matching campus.
NETWORK = {
    "alunos": rows(
        "alucod alucpf_weon iunicodempresa etapa_turma",
        *[
            (1, "a", 1, 1),
            (2, "b", 1, 1),
            (3, "c", 2, 1),
            (4, "d", 2, 1),
            (5, "e", 2, 5),
        ],
        *[(6, "a", 3, 11), (7, "g", 9, 5)],
        espcod=101,
        espduracao=10,
    ),
    "unidades": rows(
        "iunicodempresa unidade_mkt marca uf",
        (1, "P", "X", "SP"),
        (2, "Q", "X", None),
        (3, "R", None, "SP"),
    ),
    "chamadas": calls("a", "a", "a", "a", "c", "c", "", None),
    "sit_financeira": rows(
        "alucod valor_mens tempo_pagamento",
        *[
            (1, 100.0, "Isento"),
            (2, 300.0, None),
            (3, 110.0, "Isento"),
            (4, 290.0, "Isento"),
        ],
        espcod=101,
        mes_venc=7,
        bolsa_prioridade="SEM BOLSA",
    ),
}


def test_rollup_keeps_null_brand_or_state_as_separate_group(run):
    rollup = run("network_profile_rollup", NETWORK)
    assert_rows(
        rollup.select(
            "level_name", "marca", "uf", "qtd_alunos", "cr_unidade", "perc_ina"
        ),
        [
            ("state", "X", "SP", 2, 2.0, 0.5),
            ("state", "X", None, 3, 2 / 3, 1.0),
            ("state", None, "SP", 1, 4.0, None),
            ("brand", "X", None, 5, 1.2, 0.75),
            ("brand", None, None, 1, 4.0, None),
            ("network", None, None, 6, 10 / 6, 0.75),
        ],
    )


def test_cube_includes_students_without_calls_and_interpolates_percentiles(run):
    cube = run("contact_rate_cube", NETWORK).filter(
        "fase_curso = 'ALL' AND bolsa_aluno = 'ALL'"
    )
    assert_rows(
        cube.drop("fase_curso", "bolsa_aluno"),
        [
            ("Adimplente", 3, 2, 2.0, 2.0, 3.6),
            ("Inadimplente", 1, 0, 0.0, 0.0, 0.0),
            ("Sem cobrança", 3, 1, 4 / 3, 0.0, 3.2),
            ("ALL", 7, 3, 10 / 7, 0.0, 4.0),
        ],
    )


def test_ranks_campuses_by_distance_from_network_then_name(run):
    ranking = run("pilot_campus_ranking", NETWORK, pilot_campuses=["P"])
    assert_rows(
        ranking, [("Q", 3, 1 / 3, 1, 0), ("P", 2, 2 / 3, 2, 1), ("R", 1, 5 / 3, 3, 0)]
    )
    tied_ranking = run(
        "pilot_campus_ranking", NETWORK | {"alunos": NETWORK["alunos"][:4]}
    )
    assert_rows(tied_ranking, [("P", 2, 0.0, 1, 0), ("Q", 2, 0.0, 2, 0)])


def test_compares_pilot_students_with_nearest_controls(run):
    assert_rows(
        run("pilot_control_comparison", NETWORK, pilot_campuses=["P"]),
        [
            ("P", "calls", 2, 2.0, 1.0, 1 / math.sqrt(5)),
            ("P", "fee", 2, 200.0, 200.0, 0.0),
            ("P", "paid_up", 2, 0.5, 1.0, -1.0),
        ],
    )


def test_pilot_effect_is_difference_in_differences(run):
    # Students 1 and 2 are matched to controls 3 and 4. Call 1 is duplicated, and call 5 is from a different year.
    call_rows = [
        (1, "a", datetime(2020, 4, 30)),
        (1, "a", datetime(2020, 4, 30)),
        (5, "a", datetime(2019, 5, 1)),
    ]
    call_rows += [(call_id, "c", datetime(2020, 5, 1)) for call_id in (2, 3, 4)]
    april_billing = [
        line | {"mes_venc": 4, "tempo_pagamento": "Isento"}
        for line in NETWORK["sit_financeira"]
    ]
    extracts = NETWORK | {
        "chamadas": rows("call_id contact_identifier started_at", *call_rows),
        "sit_financeira": april_billing + NETWORK["sit_financeira"][1:],
    }
    assert_rows(
        run("pilot_effect_estimate", extracts, pilot_campuses=["P"]),
        [
            ("calls", 2, 0.125, 0.0, 0.0, 0.5, -0.625, 0.625 / math.sqrt(2)),
            ("arrears", 1, 0.0, 1.0, 0.0, 0.0, 1.0, 0.0),
            ("reenrolment", 0, *[None] * 6),
        ],
    )


def test_standard_error_is_clustered_by_control(run):
    extracts = NETWORK | {
        "sit_financeira": [
            line | {"mes_venc": 4} for line in NETWORK["sit_financeira"][:3]
        ],
        "engajamento": make_on_campus_rows(
            "alucod rematriculado", (1, 1), (2, 0), (3, 0)
        ),
    }
    estimates = run("pilot_effect_estimate", extracts, pilot_campuses=["P"])
    assert_rows(
        estimates.filter("outcome_name = 'reenrolment'"),
        [("reenrolment", 2, 0.0, 0.5, 0.0, 0.0, 0.5, 0.0)],
    )


def test_loss_audit_reports_dropped_rows_per_cleaning_rule(run):
    tied_line, null_funding_line = (
        NETWORK["sit_financeira"][0] | {"bolsa_prioridade": funding}
        for funding in ("FIES", None)
    )
    extracts = NETWORK | {
        "alunos": [*NETWORK["alunos"], {"alucpf_weon": ""}],
        "sit_financeira": [
            *NETWORK["sit_financeira"],
            tied_line,
            null_funding_line,
            null_funding_line | {"mes_venc": 6},
        ],
        "engajamento": make_on_campus_rows(
            "alucod cod_curso", (1, "101"), (2, "101"), (2, "101"), (3, None)
        ),
    }
    assert_rows(
        run("consolidation_loss_audit", extracts),
        [
            ("call_without_contact", 8, 2, 0.25),
            ("enrolment_blank_cpf", 8, 1, 0.125),
            ("grant_null_key", 0, 0, None),
            ("billing_null_key", 6, 1, 1 / 6),
            ("billing_tied_top", 4, 1, 0.25),
            ("engagement_bad_key", 4, 3, 0.75),
            ("student_without_campus", 7, 1, 1 / 7),
        ],
    )


def test_column_profile_treats_nan_as_null_and_signed_zeros_as_equal(run):
    grants = rows(
        "semestre_bolsa cmepercentual",
        ("", 0.0),
        ("  ", -0.0),
        ("\t", math.nan),
        (None, None),
        ("", 5.0),
    )
    profile = run("source_column_profile", {"convenio": grants})
    assert_rows(
        profile.filter(
            "column_name IN ('semestre_bolsa', 'cmepercentual', 'menmes', 'uf')"
        ).drop("table_name"),
        [
            ("semestre_bolsa", 5, 1, 3, 3, 2),
            ("cmepercentual", 5, 2, 0, 2, 2),
            ("menmes", 5, 5, 0, 0, 0),
            ("uf", 0, 0, 0, 0, 0),
        ],
    )


def test_engagement_funnel_stage_requires_previous_stage(run):
    extracts = {
        "alunos": rows(
            "iunicodempresa alucod",
            (1, 1),
            (1, 1),
            (1, 2),
            (1, 3),
            (2, 4),
            (None, 1),
            espcod=101,
        ),
        "engajamento": rows(
            "alucod cod_curso aluno_ativo rematriculado confirmou_horario acesso_ava engajamento_ac",
            *[
                (1, "101", 1, 1, 1, 0, 40.0),
                (2, "101", 1, None, 1, 1, math.nan),
                (3, "0101", 1, 1, 1, 1, 90.0),
            ],
            presencial_ead="Presencial",
        ),
    }
    funnel = run("engagement_funnel_by_campus", extracts)
    assert_rows(
        funnel, [(1, 3, 2, 2, 1, 1, 0, 40.0, None), (2, 1, 0, 0, 0, 0, 0, None, None)]
    )


def test_classifies_scholarship_changes_between_semesters(run):
    before = [(2, 100.0, 8), (3, 100.0, 8), (4, 10.0, 8), (5, 10.0, 8), (6, 10.0, None)]
    after = [
        (1, 10.0, 1),
        (3, 50.0, 1),
        (4, 10.0, 1),
        (4, 10.0, 1),
        (5, 10.0000001, 1),
        (6, 100.0, 1),
    ]
    grants = [
        grant
        for semester, semester_rows in (
            ("2019.2", before),
            ("2020.1", after),
            ("2020.1 ", [(7, 5.0, 1)]),
        )
        for grant in rows(
            "alucod cmepercentual menmes",
            *semester_rows,
            espcod=101,
            semestre_bolsa=semester,
        )
    ]
    assert_rows(
        run("scholarship_semester_change", {"convenio": grants}).drop("espcod"),
        [
            (1, None, 10.0, "gained", False),
            (2, 100.0, None, "lost", True),
            (3, 100.0, 50.0, "cut", True),
            (4, 10.0, 20.0, "raised", False),
            (5, 10.0, 10.0000001, "same", False),
            (6, math.inf, 100.0, "unknown", False),
        ],
    )


def test_arrears_use_lowest_campus_code_per_enrolment_and_accumulate_by_month(run):
    lines = [
        (1, 1, "SIM", None, 10.0),
        (1, 1, None, "Isento", 30.0),
        (1, 3, "SIM", "Pago mês", 5.0),
    ]
    lines += [(1, 3, "SIM", None, math.nan), (1, 3, "NÃO", None, 99.0)]
    lines += [(1, None, "SIM", None, 99.0), (2, 1, "SIM", None, 99.0)]
    extracts = {
        "alunos": rows("alucod iunicodempresa", (1, 8), (1, 4), (2, None), espcod=101),
        "sit_financeira": rows(
            "alucod mes_venc caixa tempo_pagamento valor_mens", *lines, espcod=101
        ),
    }
    arrears = run("monthly_arrears_by_campus", extracts)
    assert_rows(
        arrears,
        [(4, 1, 2, 1, 40.0, 10.0, 0.5, 10.0), (4, 3, 2, 2, 5.0, 5.0, 1.0, 15.0)],
    )


def test_recovered_calls_are_counted_once_when_students_share_cpf(run):
    extracts = {
        "alunos": rows(
            "alucod alucpf_weon",
            (1, "00000000123"),
            (2, "123"),
            (None, "123"),
            (3, "0"),
            (4, "9"),
        ),
        "chamadas": calls("123", "123", "000.000.001-23", "123 ", "12x3", "0", None),
    }
    assert_rows(
        run("call_identifier_recovery", extracts), [("00000000123", 4, 3, 2, 2, 2)]
    )


def test_top_callers_break_ties_by_identifier_and_report_share_of_all_campus_calls(run):
    callers = [f"{n:02}" for n in range(12)]
    enrolments = [*((1, cpf) for cpf in [*callers, "11", ""]), (2, "11"), (None, "11")]
    extracts = {
        "alunos": rows("iunicodempresa alucpf_weon", *enrolments),
        "chamadas": calls(*callers, "11", ""),
    }
    tied_rows = [
        (1, rank, caller, 1, 1 / 13) for rank, caller in enumerate(callers[:9], 2)
    ]
    assert_rows(
        run("top_callers_per_campus", extracts),
        [(1, 1, "11", 2, 2 / 13), *tied_rows, (2, 1, "11", 2, 1.0)],
    )


def test_graduation_funnel_stage_requires_previous_stage(run):
    candidate_keys = [
        ("1", "a"),
        ("2", None),
        ("3", "c"),
        ("4", "d"),
        ("5", "e"),
        ("5", "e"),
        (None, "e"),
    ]
    records = [("a", "x"), (None, "x"), ("c", None), ("d", " "), ("e", ""), ("e", "x")]
    extracts = {
        "pres_201": rows("ra mat_sn", *candidate_keys, codempresa=7, sistema="PRES"),
        "cadastradas": rows(
            "ra ativo", ("2", 1), ("3", 1), ("4", None), ("5", 0), ("5", 1)
        ),
        "colacao": rows("u_ra u_data_colacao_digital", *records),
    }
    assert_rows(
        run("graduation_funnel_by_campus", extracts), [(7, "PRES", 5, 4, 3, 2, 1)]
    )


def test_blocks_and_quarantines_only_new_candidates_with_null_secretary(
    spark, run, tmp_path
):
    march, june = date(2020, 3, 1), date(2020, 6, 1)
    candidate_rows = [
        ("1", 7, None, june),
        ("1", 7, None, june),
        ("2", 7, "", march),
        (None, 7, None, march),
    ]
    candidate_rows += [("3", None, None, None), ("4", 8, "S", june)]
    candidates = rows("ra codempresa secretarioacademico datacolacao", *candidate_rows)
    report = run(
        "missing_secretary_report",
        {"ead_192": candidates, "cadastradas": [{}]},
        output_dir=str(tmp_path),
    )
    assert_rows(report, [(7, 2, 1, june), (None, 1, 1, None)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/blocked_candidates").select("ra"),
        [("1",), ("3",)],
    )


def test_backlog_lists_registered_candidates_missing_from_remote_service(run):
    candidate_rows = [
        ("1", "a", "x"),
        ("1", "a", "y"),
        ("2", "b", ""),
        ("3", "c", None),
        ("4", "d", "y"),
        ("1", None, "y"),
    ]
    registry = [
        ("1", date(2020, 8, 9)),
        ("1", date(2020, 8, 2)),
        ("2", None),
        ("3", None),
    ]
    extracts = {
        "pres_201": rows("ra mat_sn cpf", *candidate_rows),
        "cadastradas": rows("ra dataimportacao", *registry),
        "colacao": rows("u_ra u_cpf", ("c", "y"), ("b ", "")),
    }
    backlog = run("remote_upload_backlog", extracts)
    assert_rows(
        backlog, [("1", "a", date(2020, 8, 2), -2, True), ("2", "b", None, None, False)]
    )


def test_flags_releases_with_null_cpf_invalid_date_or_shared_ra(run):
    registry = [
        ("1", None),
        ("1", None),
        ("2", "b"),
        ("3", "c"),
        ("3", None),
        ("4", "c"),
        ("5", "e"),
        (None, "b"),
    ]
    records = [
        (None, "2020-07-01"),
        ("b", "2020-02-30"),
        ("b", None),
        ("c", "01/07/2020"),
        ("e", ""),
    ]
    extracts = {
        "cadastradas": rows("ra cpf", *registry),
        "colacao": rows("u_cpf u_data_colacao_digital", *records),
    }
    assert_rows(
        run("unsafe_release_audit", extracts),
        [
            ("1", 2, 0, 1, "no_sound_match"),
            ("2", 2, 0, 1, "no_sound_match"),
            ("3", 2, 1, 2, "shared_ra"),
        ],
    )


def test_key_conflicts_compare_only_shared_columns(run):
    extracts = {
        "pres_201": rows(
            "ra nome cpf turno",
            ("1", "A", "x", "M"),
            ("2", "B", "y", "M"),
            (None, "C", "z", "M"),
        ),
        "ead_192": rows(
            "ra nome cpf polo",
            ("1", "a", None, "N"),
            ("2", "B", "y", "N"),
            (None, "D", "z", "N"),
        ),
        "cadastradas": [{"ra": "1 "}],
    }
    assert_rows(run("candidate_key_conflicts", extracts), [("1", 2, "cpf,nome", False)])


def versioned_candidates():
    """Build candidate extracts with conflicting rows for the same ``ra`` key.

    Key 1 has three versions in five rows, key 2 and the empty key have two each, and key 3 has only exact duplicates.
    """
    on_campus = [
        ("1", "A", "x"),
        ("1", "A", "x"),
        ("1", "", "x"),
        ("2", "x", None),
        ("3", None, None),
        ("", "B", "y"),
    ]
    online = [
        ("1", "A", "x"),
        ("1", None, "x"),
        ("2", None, "x"),
        ("3", None, None),
        ("", "B ", "y"),
        ("4", "C", "z"),
    ]
    return {
        "pres_201": rows("ra nome cpf", *on_campus),
        "ead_201": rows("ra nome cpf", *online, (None, "D", "z"), (None, "E", "z")),
        "cadastradas": rows("ra", ("1",), ("1",), (None,)),
    }


CONFLICTS = [
    ("1", 3, "nome", True),
    ("2", 2, "cpf,nome", False),
    ("", 2, "nome", False),
]


def test_key_conflicts_ignore_duplicates_and_treat_nulls_and_blanks_as_values(run):
    assert_rows(run("candidate_key_conflicts", versioned_candidates()), CONFLICTS)


def test_key_conflicts_compare_versions_with_single_shuffle_on_ra(run):
    plan = final_plan(run("candidate_key_conflicts", versioned_candidates()))
    comparison_plan = plan[plan.index("min(") : plan.index("pres_201")]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", comparison_plan) == ["ra"]


@pytest.mark.parametrize(("limit", "ordinary"), [(0, set()), (2, {"", "2", "3", "4"})])
def test_skewed_keys_are_handled_separately_and_yield_same_conflicts(
    run, spread_out, monkeypatch, limit, ordinary
):
    captured_dfs = []
    original_fn = duplicates._ordinary_numbers
    monkeypatch.setattr(duplicates, "CROWDED_NUMBER", limit)
    monkeypatch.setattr(
        duplicates,
        "_ordinary_numbers",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    assert_rows(run("candidate_key_conflicts", versioned_candidates()), CONFLICTS)
    assert {ra for (ra,) in sorted_rows(captured_dfs[0], "ra")} - {None} == ordinary


def test_heavily_duplicated_extracts_are_deduplicated_before_shuffle(run):
    conflicts = run(
        "candidate_key_conflicts",
        {name: records * 10 for name, records in versioned_candidates().items()},
    )
    assert_rows(conflicts, CONFLICTS)
    plan = final_plan(conflicts)
    assert "HashAggregate" in plan[: plan.index("pres_201")].rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "numbers", [[], [None] * 3, ["1"] * 3], ids=["empty", "unnumbered", "copies"]
)
def test_no_conflicts_when_no_key_has_multiple_versions(run, numbers):
    assert_rows(
        run("candidate_key_conflicts", {"pres_201": [{"ra": ra} for ra in numbers]}), []
    )


def test_lead_time_requires_valid_date_on_or_after_creation(run):
    dates = [
        "2020-01-31",
        "10/02/2020",
        "2020-03-01",
        "",
        None,
        "2020-01-30",
        "2020-02-30",
        " 2020-02-01",
    ]
    records = [("2020-01-31 23:59:59", text) for text in dates] + [
        ("2020-02-01 00:00:00", ""),
        ("2020-03-01", ""),
    ]
    lead_times = run(
        "ceremony_lead_time",
        {"colacao": rows("sys_created_on u_data_colacao_digital", *records)},
    )
    assert_rows(
        lead_times,
        [("2020-01", 8, 1, 3, 4, 10.0, 26.0), ("2020-02", 1, 1, 0, 0, None, None)],
    )


def test_history_starts_new_version_when_date_reverts(run):
    snapshots = [(1, ""), (2, None), (3, ""), (4, "x"), (4, "")]
    records = [
        (day, {"sys_id": "a", "u_data_colacao_digital": text})
        for day, text in snapshots
    ]
    responses = [(-n, day, 200, 1, [record]) for n, (day, record) in enumerate(records)]
    aug_1 = datetime(2020, 8, 1)
    aug_4 = datetime(2020, 8, 4)
    assert_rows(
        run("remote_record_history", pages(*responses)),
        [
            ("a", 1, "", aug_1, aug_4, 2),
            ("a", 2, "x", aug_4, aug_4, 1),
            ("a", 3, "", aug_4, None, 1),
        ],
    )
