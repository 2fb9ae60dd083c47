WITH targets AS (
    SELECT iunicodempresa, max(amostra_nps) AS target FROM unidades GROUP BY ALL
), queued AS (
    SELECT iunicodempresa, alucod, target,
           row_number() OVER (
               PARTITION BY iunicodempresa ORDER BY md5(concat('42:', iunicodempresa, ':', alucod))
           ) AS draw_no,
           count(*) OVER (PARTITION BY iunicodempresa) AS n_students
    FROM (SELECT DISTINCT iunicodempresa, alucod FROM alunos WHERE alucod IS NOT NULL)
    JOIN targets USING (iunicodempresa)
)
SELECT iunicodempresa, draw_no::INT AS draw_no, alucod, n_students,
       n_students / least(target, n_students) AS sample_weight
FROM queued
WHERE draw_no <= target
