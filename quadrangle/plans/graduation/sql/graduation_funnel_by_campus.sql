-- uses: distinct_candidates
SELECT c.codempresa, c.sistema, count(DISTINCT c.ra) AS n_candidates, count(DISTINCT r.ra) AS n_registered,
       count(DISTINCT r.ra) FILTER (sys_id IS NOT NULL) AS n_uploaded,
       count(DISTINCT r.ra) FILTER (u_data_colacao_digital <> '') AS n_held,
       count(DISTINCT r.ra) FILTER (u_data_colacao_digital <> '' AND r.ativo = 1) AS n_released
FROM distinct_candidates c
LEFT JOIN cadastradas r ON r.ra = c.ra
LEFT JOIN colacao ON u_ra = c.mat_sn
WHERE c.codempresa IS NOT NULL AND c.sistema IS NOT NULL AND c.ra IS NOT NULL
GROUP BY ALL
