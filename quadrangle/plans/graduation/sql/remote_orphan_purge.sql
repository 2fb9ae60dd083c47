-- uses: distinct_candidates
SELECT sys_id, u_cpf, u_ra, u_data_colacao_digital,
       u_data_colacao_digital IS NOT DISTINCT FROM ''
           AND NOT EXISTS (FROM distinct_candidates WHERE mat_sn IS NOT DISTINCT FROM u_ra) AS is_deleted
FROM colacao
