-- uses: timed_calls
WITH sizes AS (
    SELECT iunicodempresa, count(DISTINCT alucod) AS n_students FROM alunos GROUP BY iunicodempresa
)
SELECT iunicodempresa, started_at::DATE AS call_day,
       count(DISTINCT call_id) AS n_calls, count(DISTINCT contact_identifier) AS n_callers,
       n_calls / nullif(n_students, 0) AS calls_per_student
FROM timed_calls JOIN alunos ON alucpf_weon = contact_identifier JOIN sizes USING (iunicodempresa)
GROUP BY iunicodempresa, call_day, n_students
