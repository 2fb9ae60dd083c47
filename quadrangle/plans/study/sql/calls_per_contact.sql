SELECT contact_identifier, count(*) AS qtd_chamadas
FROM chamadas
WHERE contact_identifier <> ''
GROUP BY contact_identifier
