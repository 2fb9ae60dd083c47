-- uses: registry_load, graduation_sync
SELECT * EXCLUDE (is_new) REPLACE (
    CASE WHEN ra IN (SELECT ra FROM graduation_sync WHERE change_type = 'release') THEN 1 ELSE ativo END AS ativo
)
FROM registry_load
