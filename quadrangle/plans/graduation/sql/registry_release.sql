WITH qualifying AS (
    SELECT ra FROM cadastradas JOIN colacao ON u_cpf IS NOT DISTINCT FROM cpf
    WHERE u_data_colacao_digital IS DISTINCT FROM ''
)
SELECT ra, codigoaluno, cpf, ativo AS ativo_before, CASE WHEN ra IN (FROM qualifying) THEN 1 ELSE ativo END AS ativo
FROM cadastradas
