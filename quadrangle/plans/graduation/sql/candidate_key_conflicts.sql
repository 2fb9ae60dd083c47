-- uses: distinct_candidates
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM distinct_candidates WHERE ra IS NOT NULL)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ra))))
), differing AS (
    SELECT ra, column_name, count(*) AS n_versions FROM cells GROUP BY ra, column_name HAVING count(DISTINCT [cell]) > 1
)
SELECT ra, n_versions, string_agg(column_name, ',' ORDER BY column_name) AS differing_columns,
       EXISTS (FROM cadastradas r WHERE r.ra = d.ra) AS is_registered
FROM differing d
GROUP BY ra, n_versions
