-- uses: distinct_candidates
SELECT codempresa, count(*) AS n_new, count(*) FILTER (secretarioacademico IS NULL) AS n_blocked,
       min(datacolacao) FILTER (secretarioacademico IS NULL) AS first_ceremony
FROM distinct_candidates c
WHERE NOT EXISTS (FROM cadastradas r WHERE r.ra IS NOT DISTINCT FROM c.ra)
GROUP BY codempresa
HAVING n_blocked > 0
