-- uses: remote_page_ingest
WITH sightings AS (
    FROM remote_page_ingest UNION ALL BY NAME FROM colacao
), mirror AS (
    SELECT sys_id,
           any_value(u_cpf ORDER BY fetched_at DESC NULLS LAST, page_id DESC) AS u_cpf,
           any_value(u_ra ORDER BY fetched_at DESC NULLS LAST, page_id DESC) AS u_ra,
           any_value(u_data_colacao_digital ORDER BY fetched_at DESC NULLS LAST, page_id DESC)
               AS u_data_colacao_digital,
           max(fetched_at) AS last_seen_at
    FROM sightings
    GROUP BY sys_id
)
SELECT m.* EXCLUDE (last_seen_at),
       CASE WHEN c.sys_id IS NULL THEN 'inserted'
            WHEN m.u_cpf IS DISTINCT FROM c.u_cpf OR m.u_ra IS DISTINCT FROM c.u_ra
              OR m.u_data_colacao_digital IS DISTINCT FROM c.u_data_colacao_digital THEN 'updated'
            ELSE 'unchanged' END AS change_type,
       last_seen_at
FROM mirror m LEFT JOIN colacao c ON c.sys_id = m.sys_id
