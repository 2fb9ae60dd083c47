SELECT contact_identifier, count(*) AS qtd_chamadas, min(started_at) AS first_call_at, max(started_at) AS last_call_at
FROM chamadas
WHERE contact_identifier <> ''
GROUP BY contact_identifier
