-- uses: enrolment_master, flagged_billing_lines
WITH early_calls AS (
    SELECT contact_identifier, count(*) AS n FROM chamadas WHERE loaded_at < TIMESTAMP '2020-07-20' GROUP BY ALL
), early_funding AS (
    SELECT alucod, espcod, bolsa_prioridade,
           CASE WHEN bool_and(is_paid) FILTER (is_valid) THEN 'Adimplente'
                WHEN bool_and(NOT is_paid) FILTER (is_valid) THEN 'Inadimplente'
                ELSE 'Parcialmente inadimplente' END AS sit_fin
    FROM flagged_billing_lines
    WHERE mes_venc = 7 AND bolsa_prioridade IS NOT NULL AND loaded_at < TIMESTAMP '2020-07-20'
    GROUP BY alucod, espcod, bolsa_prioridade
    QUALIFY row_number() OVER (
        PARTITION BY alucod, espcod ORDER BY round(coalesce(avg(amount) FILTER (is_valid), 0), 6) DESC, bolsa_prioridade
    ) = 1
), states AS (
    SELECT m.alucod, m.espcod,
           coalesce(c.n, 0) AS calls_before, m.qtd_chamadas AS calls_after,
           f.sit_fin AS sit_fin_before, m.sit_fin AS sit_fin_after,
           CASE WHEN m.sit_bolsa = '100%Bolsista' THEN '100%BOLSISTA'
                WHEN f.bolsa_prioridade = 'FIES' THEN 'FIES'
                WHEN f.bolsa_prioridade LIKE 'PEP%' THEN 'PEP'
                ELSE 'PAGANTE' END AS bolsa_aluno_before,
           m.bolsa_aluno AS bolsa_aluno_after
    FROM enrolment_master m
    LEFT JOIN early_calls c ON c.contact_identifier = m.alucpf_weon
    LEFT JOIN early_funding f ON f.alucod = m.alucod AND f.espcod = m.espcod
)
SELECT * FROM states
WHERE calls_before <> calls_after
   OR sit_fin_before IS DISTINCT FROM sit_fin_after
   OR bolsa_aluno_before <> bolsa_aluno_after
