-- uses: page_results
SELECT *, CASE WHEN json_type(item, '$.sys_id') = 'VARCHAR' THEN nullif(item ->> '$.sys_id', '') END AS sys_id
FROM (
    SELECT fetch_id, page_id, fetched_at, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM page_results
)
WHERE json_type(item) = 'OBJECT'
