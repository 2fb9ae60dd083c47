-- uses: monthly_status_moves
WITH RECURSIVE course_statuses AS (
    SELECT espcod, unnest(['Adimplente', 'Inadimplente', 'Parcialmente inadimplente', 'Sem cobrança']) AS sit_fin
    FROM (SELECT DISTINCT espcod FROM monthly_status_moves WHERE mes_venc = 7)
), observed AS (
    SELECT espcod, from_status AS sit_fin, to_status,
           count(*) / sum(count(*)) OVER (PARTITION BY espcod, from_status) AS chance
    FROM monthly_status_moves
    WHERE mes_venc < 7
    GROUP BY espcod, from_status, to_status
), chances AS (
    SELECT espcod, sit_fin, coalesce(to_status, sit_fin) AS to_status, coalesce(chance, 1) AS chance
    FROM course_statuses LEFT JOIN observed USING (espcod, sit_fin)
), paths(espcod, mes_venc, sit_fin, expected) AS (
    SELECT espcod, mes_venc, from_status, count(*)::DOUBLE FROM monthly_status_moves WHERE mes_venc = 7 GROUP BY ALL
    UNION ALL
    SELECT espcod, mes_venc + 1, to_status, expected * chance
    FROM paths JOIN chances USING (espcod, sit_fin)
    WHERE mes_venc < 12
)
SELECT espcod, mes_venc, sit_fin, coalesce(sum(expected), 0) AS expected_enrolments
FROM (SELECT *, unnest([8, 9, 10, 11, 12]) AS mes_venc FROM course_statuses)
LEFT JOIN paths USING (espcod, mes_venc, sit_fin)
GROUP BY ALL
