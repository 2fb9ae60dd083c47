SELECT DISTINCT call_id, contact_identifier, started_at, queue_name, duration_s, started_at::DATE AS call_day,
       loaded_at > started_at + INTERVAL 24 HOURS AS is_late
FROM chamadas
WHERE started_at IS NOT NULL AND (duration_s IS NULL OR duration_s >= 0)
