-- uses: phased_enrolments, calls_per_contact, scholarship_status, leading_funding, engagement_clean
SELECT a.alucod, a.espcod::VARCHAR AS espcod, a.alucpf_weon, a.iunicodempresa, a.etapa_turma, a.espduracao,
       c.*,
       s.* EXCLUDE (alucod, espcod),
       f.* EXCLUDE (alucod, espcod),
       u.* EXCLUDE (iunicodempresa),
       e.* EXCLUDE (alucod, espcod),
       a.fase_curso,
       CASE WHEN s.sit_bolsa = '100%Bolsista' THEN '100%BOLSISTA'
            WHEN f.bolsa_prioridade = 'FIES' THEN 'FIES'
            WHEN f.bolsa_prioridade LIKE 'PEP%' THEN 'PEP'
            ELSE 'PAGANTE' END AS bolsa_aluno
FROM phased_enrolments a
LEFT JOIN calls_per_contact c ON c.contact_identifier = a.alucpf_weon
LEFT JOIN scholarship_status s ON s.alucod = a.alucod AND s.espcod = a.espcod
LEFT JOIN leading_funding f ON f.alucod = a.alucod AND f.espcod = a.espcod
LEFT JOIN unidades u ON u.iunicodempresa IS NOT DISTINCT FROM a.iunicodempresa
LEFT JOIN engagement_clean e ON e.alucod = a.alucod AND e.espcod = a.espcod::VARCHAR
