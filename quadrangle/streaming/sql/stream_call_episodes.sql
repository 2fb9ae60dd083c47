-- uses: timed_calls
WITH marked AS (
    SELECT *, started_at > lag(started_at) OVER caller + INTERVAL 24 HOURS AS opens
    FROM timed_calls
    WINDOW caller AS (PARTITION BY contact_identifier ORDER BY started_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY contact_identifier ORDER BY started_at) AS episode FROM marked
)
SELECT contact_identifier, min(started_at) AS first_call_at, max(started_at) AS last_call_at, count(*) AS n_calls,
       coalesce(sum(duration_s) FILTER (duration_s > 0), 0)::BIGINT AS talk_seconds
FROM numbered
GROUP BY contact_identifier, episode
