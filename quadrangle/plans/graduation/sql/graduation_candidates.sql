-- uses: distinct_candidates
SELECT * REPLACE (
    CASE WHEN curso = 'ENFERMAGEM' THEN ' de ENGERMAGEM'
         WHEN curso IN ('ENGENHARIA CIVIL', 'ENGENHARIA DE COMPUTAÇÃO', 'ENGENHARIA DE PRODUÇÃO') THEN 'de ' || curso
         ELSE curso END AS curso
)
FROM distinct_candidates
