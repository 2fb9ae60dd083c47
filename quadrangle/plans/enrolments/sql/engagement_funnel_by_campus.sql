-- uses: engagement_clean
SELECT a.iunicodempresa, count(*) AS n_enrolments, count(e.alucod) AS n_measured,
       count(*) FILTER (aluno_ativo = 1) AS n_active,
       count(*) FILTER (aluno_ativo = 1 AND rematriculado = 1) AS n_reenrolled,
       count(*) FILTER (aluno_ativo = 1 AND rematriculado = 1 AND confirmou_horario = 1) AS n_confirmed,
       count(*) FILTER (aluno_ativo = 1 AND rematriculado = 1 AND confirmou_horario = 1 AND acesso_ava = 1) AS n_online,
       avg(engajamento_ac) AS mean_ac, avg(engajamento_academico) AS mean_academico
FROM (SELECT DISTINCT iunicodempresa, alucod, espcod FROM alunos) a
LEFT JOIN engagement_clean e ON e.alucod = a.alucod AND e.espcod = a.espcod::VARCHAR
WHERE a.iunicodempresa IS NOT NULL AND a.alucod IS NOT NULL AND a.espcod IS NOT NULL
GROUP BY a.iunicodempresa
