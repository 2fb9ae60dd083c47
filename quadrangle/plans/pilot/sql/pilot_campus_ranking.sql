-- uses: campus_profile
WITH counts AS (
    UNPIVOT (FROM campus_profile WHERE qtd_alunos > 0)
    ON bolsista, fies, pep, pagante, calouro, veterano, formando, formado INTO NAME category VALUE n
), gaps AS (
    SELECT unidade_mkt, qtd_alunos, abs(n / qtd_alunos - sum(n) OVER network / sum(qtd_alunos) OVER network) AS gap
    FROM counts
    WINDOW network AS (PARTITION BY category)
)
SELECT unidade_mkt, qtd_alunos, sum(gap) AS mix_distance,
       (row_number() OVER (ORDER BY round(sum(gap), 9), unidade_mkt))::INT AS typical_rank,
       (unidade_mkt IN ('[Alvorim] - TAQUIRELA/SP', '[Brisalto] - MORAVINTA/MG'))::INT AS flag_unidade_alvo
FROM gaps
GROUP BY unidade_mkt, qtd_alunos
