-- uses: graduation_candidates
WITH latest AS (
    SELECT * FROM graduation_candidates
    WHERE ra IS NOT NULL AND secretarioacademico IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ra
        ORDER BY dataimportacao DESC NULLS LAST, datacolacao DESC NULLS LAST,
                 nome NULLS LAST, cpf NULLS LAST, ativo NULLS LAST
    ) = 1
)
SELECT r.ra, coalesce(c.nome, r.nome) AS nome, coalesce(c.cpf, r.cpf) AS cpf,
       coalesce(c.datacolacao, r.datacolacao) AS datacolacao, r.ativo,
       CASE WHEN coalesce(c.nome, r.nome) IS DISTINCT FROM r.nome
              OR coalesce(c.cpf, r.cpf) IS DISTINCT FROM r.cpf
              OR coalesce(c.datacolacao, r.datacolacao) IS DISTINCT FROM r.datacolacao
            THEN 'updated' ELSE 'unchanged' END AS change_type
FROM cadastradas r LEFT JOIN latest c ON c.ra = r.ra
UNION ALL
SELECT ra, nome, cpf, datacolacao, ativo, 'inserted' FROM latest ANTI JOIN cadastradas USING (ra)
