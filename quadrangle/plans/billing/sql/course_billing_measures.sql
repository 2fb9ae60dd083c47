SELECT espcod, mes_venc, count(*) AS n_lines, count(DISTINCT alucod) AS n_students,
       coalesce(sum(amount), 0) AS total_amount, avg(amount) AS mean_amount, median(amount) AS median_amount
FROM (SELECT *, CASE WHEN NOT isnan(valor_mens) THEN valor_mens END AS amount FROM sit_financeira)
WHERE espcod IS NOT NULL AND mes_venc IS NOT NULL
GROUP BY ALL
