SELECT DISTINCT call_id, contact_identifier, started_at, duration_s
FROM chamadas
WHERE contact_identifier <> '' AND started_at IS NOT NULL
