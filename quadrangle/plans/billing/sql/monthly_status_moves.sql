-- uses: flagged_billing_lines
WITH statuses AS (
    SELECT alucod, espcod, mes_venc,
           CASE WHEN bool_and(is_paid) THEN 'Adimplente'
                WHEN bool_or(is_paid) THEN 'Parcialmente inadimplente'
                ELSE 'Inadimplente' END AS status
    FROM flagged_billing_lines
    WHERE is_valid AND alucod IS NOT NULL AND espcod IS NOT NULL AND mes_venc BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT s.espcod, s.mes_venc, s.status AS from_status, coalesce(n.status, 'Sem cobrança') AS to_status
FROM statuses s
LEFT JOIN statuses n ON n.alucod = s.alucod AND n.espcod = s.espcod AND n.mes_venc = s.mes_venc + 1
