-- uses: page_objects
SELECT fetch_id, page_id, fetched_at, sys_id,
       item ->> '$.u_cpf' AS u_cpf,
       item ->> '$.u_ra' AS u_ra,
       item ->> '$.u_data_colacao_digital' AS u_data_colacao_digital,
       item ->> '$.sys_created_on' AS sys_created_on,
       item ->> '$.u_unidade.codigo' AS unidade_codigo,
       item ->> '$.u_unidade.endereco.uf' AS unidade_uf
FROM page_objects
WHERE sys_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetch_id, sys_id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
