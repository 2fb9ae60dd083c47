-- uses: flagged_billing_lines
SELECT alucod, espcod, mes_venc,
       count(*) FILTER (is_valid) AS mens_total, count(*) FILTER (is_valid AND is_paid) AS mens_adimplente,
       coalesce(sum(amount) FILTER (is_valid AND NOT is_paid), 0) AS unpaid_amount,
       CASE WHEN bool_and(is_paid) FILTER (is_valid) THEN 'Adimplente'
            WHEN bool_and(NOT is_paid) FILTER (is_valid) THEN 'Inadimplente'
            ELSE 'Parcialmente inadimplente' END AS sit_fin
FROM flagged_billing_lines
WHERE alucod IS NOT NULL AND espcod IS NOT NULL AND mes_venc IS NOT NULL
GROUP BY ALL
