"""Declared schemas for all extracts. Column names match the source systems."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


# An enrolment is identified by student id and course id.
ENROLMENT_KEY = ["alucod", "espcod"]

ENROLMENTS_SCHEMA = build_schema(
    alucod=BIGINT,
    espcod=BIGINT,
    alucpf_weon=TEXT,
    iunicodempresa=BIGINT,
    etapa_turma=BIGINT,
    espduracao=INT,
)
CALLS_SCHEMA = build_schema(
    call_id=BIGINT,
    contact_identifier=TEXT,
    started_at=LOCAL_TIME,
    loaded_at=LOCAL_TIME,
    queue_name=TEXT,
    duration_s=INT,
    note=TEXT,
)
GRANTS_SCHEMA = build_schema(
    alucod=BIGINT, espcod=BIGINT, semestre_bolsa=TEXT, cmepercentual=DOUBLE, menmes=INT
)
BILLING_LINES_SCHEMA = build_schema(
    alucod=BIGINT,
    espcod=BIGINT,
    bolsa_prioridade=TEXT,
    caixa=TEXT,
    base=TEXT,
    tempo_pagamento=TEXT,
    mes_venc=INT,
    valor_mens=DOUBLE,
    loaded_at=LOCAL_TIME,
)
CAMPUSES_SCHEMA = build_schema(
    iunicodempresa=BIGINT, unidade_mkt=TEXT, marca=TEXT, uf=TEXT, amostra_nps=INT
)
ENGAGEMENT_SCHEMA = build_schema(
    alucod=BIGINT,
    cod_curso=TEXT,
    presencial_ead=TEXT,
    tipo_oferta=TEXT,
    aluno_ativo=INT,
    rematriculado=INT,
    historico_academico_192=INT,
    confirmou_horario=INT,
    acesso_ava=INT,
    engajamento_ac=DOUBLE,
    engajamento_academico=DOUBLE,
)
# The 21 columns shared by all graduation candidate extracts.
CANDIDATES_SCHEMA = build_schema(
    codigoaluno=BIGINT,
    ra=TEXT,
    nome=TEXT,
    cpf=TEXT,
    codigocurso=BIGINT,
    curso=TEXT,
    unidade=TEXT,
    enderecounidade=TEXT,
    cnpj=TEXT,
    codempresa=BIGINT,
    marca=TEXT,
    diretor=TEXT,
    secretarioacademico=TEXT,
    local_colacao=TEXT,
    sistema=TEXT,
    grau=TEXT,
    datacolacao=DATE,
    ativo=INT,
    periodo=TEXT,
    dataimportacao=DATE,
    mat_sn=TEXT,
)
REGISTRY_SCHEMA = build_schema(
    CANDIDATES_SCHEMA["ra"],
    *(
        field
        for field in CANDIDATES_SCHEMA
        if field.name not in ("ra", "sistema", "mat_sn")
    ),
)
# The remote ceremony record fields used by the graduation sync.
CEREMONIES_SCHEMA = build_schema(
    sys_id=TEXT, u_cpf=TEXT, u_ra=TEXT, u_data_colacao_digital=TEXT
)
REMOTE_RECORDS_SCHEMA = build_schema(*CEREMONIES_SCHEMA, sys_created_on=TEXT)
REMOTE_PAGES_SCHEMA = build_schema(
    page_id=BIGINT,
    fetch_id=BIGINT,
    fetched_at=LOCAL_TIME,
    page_offset=BIGINT,
    page_limit=INT,
    total_count=BIGINT,
    http_status=INT,
    body=TEXT,
)

EXTRACT_SCHEMAS = {
    "alunos": ENROLMENTS_SCHEMA,
    "chamadas": CALLS_SCHEMA,
    "convenio": GRANTS_SCHEMA,
    "sit_financeira": BILLING_LINES_SCHEMA,
    "unidades": CAMPUSES_SCHEMA,
    "engajamento": ENGAGEMENT_SCHEMA,
    "pres_201": build_schema(*CANDIDATES_SCHEMA, turno=TEXT),
    "ead_192": build_schema(*CANDIDATES_SCHEMA, polo=TEXT),
    "ead_201": build_schema(*CANDIDATES_SCHEMA, polo=TEXT, observacao=TEXT),
    "cadastradas": REGISTRY_SCHEMA,
    "colacao": REMOTE_RECORDS_SCHEMA,
    "colacao_paginas": REMOTE_PAGES_SCHEMA,
    "colacao_digitada": build_schema(
        entry_id=BIGINT, u_cpf=TEXT, u_ra=TEXT, u_data_colacao_digital=TEXT
    ),
}
STUDY_EXTRACTS = (
    "alunos",
    "chamadas",
    "convenio",
    "sit_financeira",
    "unidades",
    "engajamento",
)
CANDIDATE_EXTRACTS = ("pres_201", "ead_192", "ead_201")
