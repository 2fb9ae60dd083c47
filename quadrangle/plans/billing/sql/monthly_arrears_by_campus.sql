-- uses: flagged_billing_lines
WITH campuses AS (
    SELECT alucod, espcod, min(iunicodempresa) AS iunicodempresa FROM alunos GROUP BY ALL
), months AS (
    SELECT iunicodempresa, mes_venc, count(*) AS n_lines, count(*) FILTER (NOT is_paid) AS n_unpaid,
           sum(amount) AS billed_amount, coalesce(sum(amount) FILTER (NOT is_paid), 0) AS unpaid_amount
    FROM flagged_billing_lines JOIN campuses USING (alucod, espcod)
    WHERE is_valid AND mes_venc IS NOT NULL AND iunicodempresa IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_unpaid / n_lines AS unpaid_share,
       sum(unpaid_amount) OVER (PARTITION BY iunicodempresa ORDER BY mes_venc) AS unpaid_to_date
FROM months
