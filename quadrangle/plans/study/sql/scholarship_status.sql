WITH totals AS (
    SELECT semestre_bolsa, alucod, espcod,
           coalesce(sum(cmepercentual) FILTER (NOT isnan(cmepercentual)), 0) AS total,
           count(DISTINCT menmes) AS n_months
    FROM convenio
    WHERE semestre_bolsa IS NOT NULL AND alucod IS NOT NULL AND espcod IS NOT NULL
    GROUP BY ALL
)
SELECT semestre_bolsa, alucod, espcod,
       CASE WHEN n_months > 0 THEN total / n_months WHEN total <> 0 THEN total * 'inf'::DOUBLE END AS percentual_bolsa,
       CASE WHEN round(percentual_bolsa, 6) >= 100 THEN '100%Bolsista' ELSE 'Pagante' END AS sit_bolsa
FROM totals
