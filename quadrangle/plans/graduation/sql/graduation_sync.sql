-- uses: new_registrations, registry_load, remote_upload_list, remote_orphan_purge
SELECT 'insert' AS change_type, ra, cpf, sistema, NULL::VARCHAR AS sys_id FROM new_registrations
UNION ALL
SELECT 'upload', ra, cpf, sistema, NULL FROM remote_upload_list
UNION ALL
SELECT 'delete', u_ra, u_cpf, NULL, sys_id FROM remote_orphan_purge WHERE is_deleted
UNION ALL
SELECT 'release', ra, cpf, NULL, sys_id
FROM registry_load JOIN colacao ON u_cpf IS NOT DISTINCT FROM cpf
WHERE u_data_colacao_digital IS DISTINCT FROM ''
