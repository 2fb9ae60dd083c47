-- uses: page_results, page_objects
WITH polls AS (
    SELECT fetch_id, count(*) AS n_pages, count(*) FILTER (items IS NULL) AS n_bad_pages,
           max(total_count) AS n_announced
    FROM page_results
    GROUP BY fetch_id
)
SELECT fetch_id, n_pages, n_bad_pages, n_announced, count(sys_id) AS n_received, count(DISTINCT sys_id) AS n_distinct,
       n_distinct IS NOT DISTINCT FROM n_announced AS is_complete
FROM polls LEFT JOIN page_objects USING (fetch_id)
GROUP BY fetch_id, n_pages, n_bad_pages, n_announced
