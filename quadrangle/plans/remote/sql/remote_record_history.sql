-- uses: remote_page_ingest
WITH sightings AS (
    SELECT *, u_data_colacao_digital IS DISTINCT FROM lag(u_data_colacao_digital) OVER polls AS is_change
    FROM remote_page_ingest
    WHERE u_data_colacao_digital IS NOT NULL
    WINDOW polls AS (PARTITION BY sys_id ORDER BY fetched_at, page_id)
), numbered AS (
    SELECT *, (count_if(is_change) OVER (PARTITION BY sys_id ORDER BY fetched_at, page_id))::INT AS version_no
    FROM sightings
)
SELECT sys_id, version_no, u_data_colacao_digital, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY sys_id ORDER BY version_no) AS valid_to, count(*) AS n_sightings
FROM numbered
GROUP BY sys_id, version_no, u_data_colacao_digital
