-- uses: flagged_billing_lines
WITH fundings AS (
    SELECT alucod, espcod, bolsa_prioridade,
           coalesce(sum(amount) FILTER (is_valid), 0) AS ticket_semestral,
           coalesce(avg(amount) FILTER (is_valid), 0) AS ticket_medio,
           count(*) FILTER (is_valid AND is_paid) AS mens_adimplente,
           count(*) FILTER (is_valid AND NOT is_paid) AS mens_inadimplente,
           count(*) FILTER (is_valid) AS mens_total
    FROM flagged_billing_lines
    WHERE mes_venc = 7 AND alucod IS NOT NULL AND espcod IS NOT NULL AND bolsa_prioridade IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY alucod, espcod ORDER BY round(ticket_medio, 6) DESC) AS place
    FROM fundings
)
SELECT * EXCLUDE (place),
       CASE WHEN mens_adimplente > 0 AND mens_inadimplente = 0 THEN 'Adimplente'
            WHEN mens_inadimplente > 0 AND mens_adimplente = 0 THEN 'Inadimplente'
            ELSE 'Parcialmente inadimplente' END AS sit_fin,
       avg(place) OVER (PARTITION BY alucod, espcod, round(ticket_medio, 6)) AS funding_rank
FROM placed
