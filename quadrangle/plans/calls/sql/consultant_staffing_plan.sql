-- uses: cpf_spellings, timed_calls
WITH served AS (
    SELECT DISTINCT call_id, started_at, duration_s, iunicodempresa
    FROM timed_calls
    JOIN cpf_spellings caller ON caller.spelling = contact_identifier
    JOIN cpf_spellings student ON student.cpf = caller.cpf
    JOIN alunos ON alucpf_weon = student.spelling
    WHERE duration_s > 0 AND iunicodempresa IS NOT NULL
), months AS (
    SELECT iunicodempresa, strftime(started_at, '%Y-%m') AS busiest_month, sum(seconds) / 3600 AS talk_hours
    FROM (SELECT *, duration_s / count(*) OVER (PARTITION BY call_id) AS seconds FROM served)
    GROUP BY ALL
)
SELECT *, ceil(round(talk_hours, 6) / 80)::BIGINT AS n_consultants
FROM months
QUALIFY row_number() OVER (PARTITION BY iunicodempresa ORDER BY round(talk_hours, 6) DESC, busiest_month) = 1
