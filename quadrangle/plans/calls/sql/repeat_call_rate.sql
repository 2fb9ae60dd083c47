-- uses: cpf_spellings
WITH calls AS (
    SELECT DISTINCT call_id, cpf, started_at, queue_name
    FROM chamadas JOIN cpf_spellings ON spelling = contact_identifier
    WHERE started_at IS NOT NULL
), followed AS (
    SELECT *, lead(started_at) OVER caller < started_at + INTERVAL 7 DAYS AS repeated,
           lead(queue_name) OVER caller AS next_queue
    FROM calls
    WINDOW caller AS (PARTITION BY cpf ORDER BY started_at, call_id)
)
SELECT queue_name, strftime(started_at, '%Y-%m') AS call_month, count(*) AS n_calls,
       count(*) FILTER (repeated) AS n_repeated,
       count(*) FILTER (repeated AND next_queue = queue_name) AS n_repeated_in_queue,
       n_repeated / n_calls AS repeat_share
FROM followed
WHERE queue_name IS NOT NULL
GROUP BY queue_name, call_month
