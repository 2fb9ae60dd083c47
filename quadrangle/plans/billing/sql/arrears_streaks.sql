-- uses: flagged_billing_lines
WITH behind AS (
    SELECT alucod, espcod, mes_venc, sum(amount) AS amount
    FROM flagged_billing_lines
    WHERE is_valid AND NOT is_paid AND alucod IS NOT NULL AND espcod IS NOT NULL AND mes_venc BETWEEN 1 AND 12
    GROUP BY ALL
), openings AS (
    SELECT b.* FROM behind b
    ANTI JOIN behind p ON p.alucod = b.alucod AND p.espcod = b.espcod AND p.mes_venc = b.mes_venc - 1
)
SELECT b.alucod, b.espcod, o.mes_venc AS first_month, max(b.mes_venc) AS last_month, count(*)::INT AS n_months,
       sum(b.amount) AS unpaid_amount
FROM behind b ASOF JOIN openings o ON o.alucod = b.alucod AND o.espcod = b.espcod AND b.mes_venc >= o.mes_venc
GROUP BY ALL
