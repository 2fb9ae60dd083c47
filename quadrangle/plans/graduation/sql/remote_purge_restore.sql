SELECT sys_id, u_cpf, u_ra, u_data_colacao_digital,
       CASE
           WHEN u_data_colacao_digital IS DISTINCT FROM ''
             OR EXISTS (FROM pres_201 WHERE mat_sn IS NOT DISTINCT FROM u_ra)
             OR EXISTS (FROM ead_192 WHERE mat_sn IS NOT DISTINCT FROM u_ra) THEN 'kept'
           WHEN EXISTS (FROM ead_201 WHERE mat_sn IS NOT DISTINCT FROM u_ra) THEN 'restored'
           ELSE 'deleted'
       END AS record_state
FROM colacao
