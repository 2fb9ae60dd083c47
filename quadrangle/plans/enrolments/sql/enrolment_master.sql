-- uses: phased_enrolments, calls_per_contact, scholarship_status, billing_summary
WITH enrolments AS (
    SELECT * FROM phased_enrolments
    WHERE alucod IS NOT NULL AND espcod IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY alucod, espcod
        ORDER BY etapa_turma DESC NULLS LAST, iunicodempresa NULLS LAST, espduracao NULLS LAST, alucpf_weon NULLS LAST
    ) = 1
), funding AS (
    SELECT * FROM billing_summary
    QUALIFY row_number() OVER (PARTITION BY alucod, espcod ORDER BY funding_rank, bolsa_prioridade) = 1
)
SELECT a.alucod, a.espcod, a.alucpf_weon, a.iunicodempresa,
       (SELECT min(u.unidade_mkt) FROM unidades u WHERE u.iunicodempresa = a.iunicodempresa) AS unidade_mkt,
       coalesce(c.qtd_chamadas, 0) AS qtd_chamadas,
       s.sit_bolsa, f.bolsa_prioridade, f.ticket_medio, f.sit_fin,
       (SELECT max(CASE WHEN NOT isnan(e.engajamento_academico) THEN e.engajamento_academico END) FROM engajamento e
        WHERE e.presencial_ead = 'Presencial' AND e.alucod = a.alucod AND e.cod_curso = a.espcod::VARCHAR
       ) AS engajamento_academico,
       a.fase_curso,
       CASE WHEN s.sit_bolsa = '100%Bolsista' THEN '100%BOLSISTA'
            WHEN f.bolsa_prioridade = 'FIES' THEN 'FIES'
            WHEN f.bolsa_prioridade LIKE 'PEP%' THEN 'PEP'
            ELSE 'PAGANTE' END AS bolsa_aluno
FROM enrolments a
LEFT JOIN calls_per_contact c ON c.contact_identifier = a.alucpf_weon
LEFT JOIN scholarship_status s ON s.alucod = a.alucod AND s.espcod = a.espcod AND s.semestre_bolsa = '2020.1'
LEFT JOIN funding f ON f.alucod = a.alucod AND f.espcod = a.espcod
