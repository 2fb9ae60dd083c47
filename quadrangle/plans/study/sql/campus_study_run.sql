-- uses: students_with_consultants
WITH outputs(output_name) AS (
    VALUES ('alunos_consolidado'), ('unidades_tipo'), ('alunos_alvo'), ('carteira'), ('formados')
), members AS (
    SELECT alucod, unidade_mkt, unnest([
               'alunos_consolidado',
               CASE WHEN unidade_mkt IS NOT NULL THEN 'unidades_tipo' END,
               CASE WHEN flag_unidade_alvo = 1 THEN 'alunos_alvo' END,
               CASE WHEN flag_unidade_alvo = 1 THEN 'carteira' END,
               CASE WHEN fase_curso = 'FORMADO' THEN 'formados' END
           ]) AS output_name
    FROM students_with_consultants
)
SELECT output_name, count(alucod) AS n_students, count(DISTINCT unidade_mkt) AS n_campuses
FROM outputs LEFT JOIN members USING (output_name)
GROUP BY output_name
