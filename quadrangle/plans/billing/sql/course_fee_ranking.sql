-- uses: billing_summary
SELECT alucod, espcod, bolsa_prioridade, ticket_medio,
       avg(place) OVER (PARTITION BY espcod, round(ticket_medio, 6)) AS fee_rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY espcod ORDER BY round(ticket_medio, 6) DESC) AS place
    FROM billing_summary
)
