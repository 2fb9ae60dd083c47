-- uses: distinct_candidates
WITH RECURSIVE sightings(alucod, cpf) AS (
    SELECT alucod, alucpf_weon FROM alunos
    UNION SELECT codigoaluno, cpf FROM distinct_candidates
    UNION SELECT codigoaluno, cpf FROM cadastradas
), holdings AS (
    SELECT DISTINCT alucod,
           CASE WHEN regexp_full_match(digits, '[0-9]{1,11}') THEN nullif(digits::BIGINT, 0) END AS cpf
    FROM (SELECT alucod, regexp_replace(cpf, '[. -]', '', 'g') AS digits FROM sightings WHERE alucod IS NOT NULL)
), reached(alucod, other) AS (
    SELECT alucod, alucod FROM holdings
    UNION
    SELECT r.alucod, b.alucod FROM reached r JOIN holdings a ON a.alucod = r.other JOIN holdings b ON b.cpf = a.cpf
)
SELECT r.alucod, min(r.other) AS cluster_id, count(DISTINCT r.other) AS n_students, count(DISTINCT h.cpf) AS n_cpfs
FROM reached r JOIN holdings h ON h.alucod = r.other
GROUP BY r.alucod
