-- uses: page_objects
SELECT ra, min(fetched_at) AS released_at, count(DISTINCT sys_id) AS n_records, 1 AS ativo
FROM page_objects JOIN cadastradas ON cpf IS NOT DISTINCT FROM (item ->> '$.u_cpf')
WHERE sys_id IS NOT NULL AND (item ->> '$.u_data_colacao_digital') IS DISTINCT FROM '' AND ra IS NOT NULL
GROUP BY ra
