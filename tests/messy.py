"""Small test extracts with nulls, duplicates, ties and near matches. All names, IDs and responses are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

from quadrangle.plans.study.inputs import PILOT_CAMPUSES

STUDENTS = [None, -5, *range(1, 31)]
COURSES = [None, 101, 101, 101, 102, 102]
CAMPUS_CODES = [None, 1, 2, 3, 4, 5, 6, 9]
CPFS = [
    None,
    "",
    " ",
    "00000000000",
    "000.000.000-07",
    "7",
    "00000000008 ",
    "1\n",
    *(f"{n:011}" for n in range(1, 30)),
]
NUMBERS = [None, "", "R1 ", *(f"R{n}" for n in range(1, 40))]
REMOTE_NUMBERS = [None, "", "M1 ", *(f"M{n}" for n in range(1, 50))]
NAMES = [
    None,
    " ",
    "A",
    "AB",
    "ANA CONCEIÇÃO",
    "ana conceição ",
    "ANA CONCEICAO",
    "ANNA CONCEIÇÃO",
    "RUI 😀",
    "RUI SÁ",
]
CEREMONY_DATES = [
    None,
    "",
    "",
    "",
    " ",
    "2020-07-01",
    "2020-03-09",
    "05/03/2020",
    "2020-02-30",
    "2020-7-1",
    "em breve",
]
CREATION_TIMES = [
    "2019-12-31 23:59:59",
    "2020-01-01 00:00:00",
    "2020-01-01 00:00:01",
    "2020-03-08 02:30:00",
    "2020-03-09 10:00:00",
    "2020-02-30 10:00:00",
    "2020-03-01T10:00:00",
    "2020-03-01 10:00:00\n",
    "ontem",
]
BAD_BODIES = [
    None,
    "",
    "<html>em manutenção</html>",
    '{"result":[{"sys_id":"id1","u_cpf":"00000000001"},{"sys_id":"id2"',
    '{"result":[{"sys_id":"id1"}]} and more',
    '{"result":[{"sys_id":"id1"}]}}',
    '[{"result":[{"sys_id":"id1"}]}]',
    '{"result":{"sys_id":"id1"}}',
    '{"result":"[]"}',
    '{"error":{"message":"busy"}}',
    "{'result':[{'sys_id':'id1'}]}",
]


class _RandomSampler(random.Random):
    def hot(self, values: list) -> object:
        """Sample a value with skew: return the last a third of the time, otherwise choose uniformly."""
        return values[-1] if self.random() < 1 / 3 else self.choice(values)

    def rows(self, n_rows: int, **columns: list) -> list[dict]:
        return [
            {name: self.hot(values) for name, values in columns.items()}
            for _ in range(n_rows)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))


def _calls(rng: _RandomSampler) -> list[dict]:
    # The first date range spans the transition to daylight saving time.
    start_times = [
        range_start + timedelta(hours=hours, microseconds=micros)
        for range_start in (datetime(2020, 3, 5), datetime(2020, 7, 15))
        for hours in range(0, 300, 2)
        for micros in (0, 0, 0, 1)
    ]
    calls = rng.rows(
        400,
        contact_identifier=CPFS,
        queue_name=[None, "", "ALL", "matrícula", "financeiro"],
        duration_s=[None, -1, 0, 1, 60, 86_400, 200_000, 7200],
        note=[None, "", "  ", 'line\nbreak "quoted"\t😀'],
    )
    for call_id, call in enumerate(calls):
        start = rng.choice(start_times)
        delay = timedelta(hours=rng.choice([0, 1, 24, 24, 25, 400]))
        call |= {
            "call_id": call_id,
            "started_at": start if call_id % 25 else None,
            "loaded_at": start + delay,
        }
    return calls


def _generate_candidates(rng: _RandomSampler) -> list[dict]:
    return rng.rows(
        90,
        codigoaluno=[*STUDENTS, *range(100, 160)],
        ra=NUMBERS,
        nome=NAMES,
        cpf=[*CPFS, *map(str, range(500, 560)), None],
        codigocurso=COURSES,
        curso=[
            None,
            "ENFERMAGEM",
            "enfermagem",
            "ENGENHARIA CIVIL",
            "de ENGENHARIA CIVIL",
            "ENGENHARIA DE PRODUÇÃO",
        ],
        codempresa=[None, 1, 2],
        secretarioacademico=[None, "", "SECRETÁRIA"],
        sistema=[None, "EAD", "PRES"],
        datacolacao=[None, date(2020, 7, 1), date(2020, 8, 1)],
        ativo=[None, 1, 0],
        dataimportacao=[None, date(2020, 3, 5), date(2020, 8, 5)],
        mat_sn=REMOTE_NUMBERS[:35],
    )


def _generate_page_body(rng: _RandomSampler) -> str:
    items = []
    for _ in range(rng.randrange(7)):
        record = {
            "sys_id": rng.hot(
                [
                    None,
                    "",
                    7,
                    {"id": "id1"},
                    *(f"id{n}" for n in (1, 2, 3, 4, 98, 99, 0)),
                ]
            ),
            "u_cpf": rng.hot([*CPFS, 12, True, None]),
            "u_ra": rng.choice([*REMOTE_NUMBERS, ["é", 1.5], {"z": 1, "a": [None]}]),
            "u_data_colacao_digital": rng.choice(CEREMONY_DATES[:7]),
            "sys_created_on": rng.choice(CREATION_TIMES),
            "u_unidade": rng.choice(
                [
                    "",
                    '{"codigo":"9"}',
                    [{"codigo": "9"}],
                    {},
                    {"endereco": "", "codigo": 4},
                ]
                + [
                    {
                        "codigo": "1",
                        "endereco": {
                            "cidade": "SÃO JOÃO 😀",
                            "uf": "SP",
                            "geo": {"lat": None},
                        },
                    }
                ]
                * 5
            ),
            "u_unidade.codigo": "dotted",
        }
        record = {name: value for name, value in record.items() if rng.random() < 0.9}
        items.append(
            rng.choice(
                [record] * 24
                + [None, 3, "text", "{not json", json.dumps(record), [record]]
            )
        )
    return json.dumps(
        {"result": items}, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _generate_pages(rng: _RandomSampler) -> list[dict]:
    bodies = BAD_BODIES + [_generate_page_body(rng) for _ in range(70)]
    return [
        {
            "page_id": page_id,
            "fetch_id": rng.randrange(30),
            "fetched_at": datetime(2020, 8, rng.randint(1, 9)),
            "page_offset": 0,
            "page_limit": 10,
            "total_count": rng.choice([None, 0, 1, 2, 3]),
            "http_status": (
                200 if body in BAD_BODIES else rng.choice([None, 429, *[200] * 12])
            ),
            "body": body,
        }
        for page_id, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def generate_messy_extracts(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every extract. Most columns are skewed, with one value in about a third of the rows."""
    rng = _RandomSampler(seed)
    flag_values = [None, 2, 0, 1]
    score_values = [None, math.nan, -0.0, 0.0, 12.5, 99.0, 50.0]
    candidates = _generate_candidates(rng)
    tables = {
        "alunos": rng.rows(
            150,
            alucod=STUDENTS,
            espcod=COURSES,
            alucpf_weon=CPFS,
            iunicodempresa=[*CAMPUS_CODES, 1],
            etapa_turma=[None, -1, 0, 2, 8, 10, 11, 3],
            espduracao=[None, 0, 10, 10],
        ),
        "chamadas": _calls(rng),
        "convenio": rng.rows(
            200,
            alucod=STUDENTS,
            espcod=COURSES,
            semestre_bolsa=[None, "2020.1 ", "2019.2", "2019.2", "2020.1"],
            cmepercentual=[None, math.nan, -50.0, 0.0, 33.3, 33.4, 50.0, 100.0],
            menmes=[None, -3, 65, 2, 1],
        ),
        "sit_financeira": rng.rows(
            900,
            alucod=STUDENTS,
            espcod=COURSES,
            bolsa_prioridade=[None, "", "FIES", "FIES ", "PEP30", "pep30", "SEM BOLSA"],
            caixa=[None, "NÃO", "NAO", "SIM"],
            base=[None, "CONVMENS", "MENS"],
            tempo_pagamento=[
                None,
                "Em aberto",
                "Pago mês",
                "Pago mes",
                "Isento",
                "Pago até o vencimento",
            ],
            mes_venc=[None, 0, 12, 13, 39, 8, *range(1, 8)],
            valor_mens=[None, math.nan, -100.0, 0.0, 0.1, 0.2, 300.0, 500.0, 400.0],
            loaded_at=[
                datetime(2020, 3, 5),
                datetime(2020, 3, 8, 2),
                datetime(2020, 7, 20),
                datetime(2020, 7, 16),
            ],
        ),
        "unidades": [
            {
                "iunicodempresa": code,
                "unidade_mkt": name,
                "marca": brand,
                "uf": state,
                "amostra_nps": sample_size,
            }
            for code, name, brand, state, sample_size in [
                (1, PILOT_CAMPUSES[0], "Alvorim", "SP", 5),
                (2, PILOT_CAMPUSES[1], "Brisalto", None, 500),
                (3, "Norte", None, "SP", 0),
                (3, "norte ", "Alvorim", "SP", None),
                (4, "Norte", "Alvorim", "BA", 2),
                (5, None, "Alvorim", "BA", -1),
                (6, "Ésul", "Brisalto", "RS", 3),
                (None, "Sem código", "Brisalto", "MG", 3),
            ]
        ],
        "engajamento": rng.rows(
            150,
            alucod=STUDENTS,
            cod_curso=[None, "101.0", "0101", "101 ", "N/D", "102", "101"],
            presencial_ead=[None, "EAD", "presencial", "Presencial", "Presencial"],
            tipo_oferta=[None, "Outra", "Regular"],
            aluno_ativo=flag_values,
            rematriculado=flag_values,
            historico_academico_192=[None],
            confirmou_horario=flag_values,
            acesso_ava=flag_values,
            engajamento_ac=score_values,
            engajamento_academico=score_values,
        ),
        "pres_201": [
            row | {"turno": rng.choice([None, "NOTURNO"])} for row in candidates[:50]
        ],
        "ead_192": [row | {"polo": "CENTRO"} for row in candidates[40:70]],
        "ead_201": [
            row | {"observacao": rng.choice([None, "", "long\n" * 500])}
            for row in candidates[60:]
        ],
        "cadastradas": [
            row | {"ra": rng.hot(NUMBERS[seed % 2 : 22]), "cpf": rng.hot(CPFS)}
            for row in candidates[:50]
        ],
    }
    records = rng.rows(
        70,
        u_cpf=CPFS,
        u_ra=REMOTE_NUMBERS,
        u_data_colacao_digital=CEREMONY_DATES[::-1],
        sys_created_on=CREATION_TIMES[::-1],
    )
    return {name: rng.with_copies(rows) for name, rows in tables.items()} | {
        "colacao": [
            record | {"sys_id": f"id{index}"} for index, record in enumerate(records)
        ],
        "colacao_paginas": _generate_pages(rng),
        "colacao_digitada": [
            record | {"entry_id": index} for index, record in enumerate(records)
        ],
    }
