-- uses: new_registrations
SELECT mat_sn AS ra, cpf, sistema
FROM new_registrations
WHERE NOT EXISTS (FROM colacao WHERE u_ra IS NOT DISTINCT FROM mat_sn)
