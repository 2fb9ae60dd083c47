WITH calls AS (
    SELECT DISTINCT call_id, queue_name, started_at, started_at + to_seconds(duration_s) AS ended_at
    FROM chamadas
    WHERE queue_name IS NOT NULL AND started_at IS NOT NULL AND duration_s > 0
), parts AS (
    SELECT queue_name, midnight::DATE AS call_day,
           greatest(started_at, midnight) AS since, least(ended_at, midnight + INTERVAL 1 DAY) AS till
    FROM (SELECT *, unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight FROM calls)
), changes AS (
    SELECT queue_name, call_day, since AS instant, 1 AS change, (epoch_us(till) - epoch_us(since)) / 1e6 AS talk
    FROM parts
    UNION ALL
    SELECT queue_name, call_day, till, -1, 0 FROM parts
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY queue_name, call_day ORDER BY instant) AS in_progress FROM changes
)
SELECT queue_name, call_day, max(in_progress)::BIGINT AS peak_calls,
       first(instant ORDER BY in_progress DESC, instant) AS peak_at, sum(talk) AS talk_seconds
FROM levels
GROUP BY ALL
