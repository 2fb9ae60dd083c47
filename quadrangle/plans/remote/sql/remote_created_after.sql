-- uses: ceremony_dates
SELECT sys_id, u_cpf, u_ra, u_data_colacao_digital, created_at
FROM ceremony_dates
WHERE created_at > TIMESTAMP '2020-01-01'
