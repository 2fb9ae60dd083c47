WITH progressed AS (
    SELECT *, CASE WHEN espduracao <> 0 THEN etapa_turma / espduracao
                   WHEN espduracao = 0 AND etapa_turma <> 0 THEN etapa_turma * 'inf'::DOUBLE END AS progress
    FROM alunos
    WHERE alucpf_weon IS DISTINCT FROM ''
)
SELECT * EXCLUDE (progress),
       CASE WHEN progress <= 0.2 THEN 'CALOURO'
            WHEN progress BETWEEN 0.8 AND 1 THEN 'FORMANDO'
            WHEN progress > 1 THEN 'FORMADO'
            ELSE 'VETERANO' END AS fase_curso
FROM progressed
