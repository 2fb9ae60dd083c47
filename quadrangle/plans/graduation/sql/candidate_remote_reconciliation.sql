-- uses: distinct_candidates
SELECT ra, mat_sn, cpf, sistema, sys_id, u_cpf, u_ra, u_data_colacao_digital,
       CASE WHEN sys_id IS NULL THEN 'left_only' WHEN is_candidate THEN 'both' ELSE 'right_only' END AS merge_side
FROM (SELECT *, true AS is_candidate FROM distinct_candidates)
FULL JOIN colacao ON u_ra IS NOT DISTINCT FROM mat_sn
