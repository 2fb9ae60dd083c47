-- uses: enrolment_master
SELECT coalesce(phase, 'ALL') AS fase_curso, coalesce(funding, 'ALL') AS bolsa_aluno,
       coalesce(status, 'ALL') AS sit_fin,
       count(*) AS n_enrolments, count(*) FILTER (calls > 0) AS n_callers, avg(calls) AS mean_calls,
       quantile_cont(calls, 0.5) AS median_calls, quantile_cont(calls, 0.9) AS p90_calls
FROM (
    SELECT fase_curso, bolsa_aluno, coalesce(sit_fin, 'Sem cobrança'), qtd_chamadas FROM enrolment_master
) AS enrolments(phase, funding, status, calls)
GROUP BY CUBE (phase, funding, status)
HAVING count(*) > 0
