-- uses: enrolment_master
WITH enrolments AS (
    SELECT *, ticket_medio::DECIMAL(30, 6) AS fee,
           unidade_mkt IN ('[Alvorim] - TAQUIRELA/SP', '[Brisalto] - MORAVINTA/MG') AS is_pilot
    FROM enrolment_master
)
SELECT p.alucod, p.espcod, p.unidade_mkt, c.alucod AS control_alucod, c.unidade_mkt AS control_unidade_mkt,
       abs(p.fee - c.fee)::DOUBLE AS ticket_gap
FROM (FROM enrolments WHERE is_pilot) p
LEFT JOIN (FROM enrolments WHERE NOT is_pilot AND fee IS NOT NULL) c
  ON c.espcod = p.espcod AND c.fase_curso = p.fase_curso AND c.bolsa_aluno = p.bolsa_aluno AND p.fee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.alucod, p.espcod ORDER BY abs(p.fee - c.fee), c.alucod) = 1
