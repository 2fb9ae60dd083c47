-- uses: registry_load
SELECT * EXCLUDE (is_new) FROM registry_load WHERE is_new
