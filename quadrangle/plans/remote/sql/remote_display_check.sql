-- uses: page_objects
WITH members AS (
    SELECT fetch_id, member.key AS field_name, member.type AS kind
    FROM page_objects, json_each(item) AS member
    QUALIFY row_number() OVER (PARTITION BY page_id, place, member.key ORDER BY member.id DESC) = 1
),
polls AS (SELECT fetch_id, count(*) AS n_records FROM page_objects GROUP BY fetch_id),
fields AS (
    FROM members
    UNION ALL
    SELECT fetch_id, unnest(['sys_id', 'u_cpf', 'u_ra', 'u_data_colacao_digital']), 'NULL' FROM polls
)
SELECT fetch_id, field_name,
       count(*) FILTER (kind = 'VARCHAR') AS n_text,
       n_records - count(*) FILTER (kind <> 'NULL') AS n_missing,
       count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS n_nested,
       count(*) FILTER (kind NOT IN ('VARCHAR', 'NULL', 'OBJECT', 'ARRAY')) AS n_other,
       n_nested + n_other = 0 AS is_display_text
FROM fields JOIN polls USING (fetch_id)
GROUP BY fetch_id, field_name, n_records
