-- uses: new_registrations
SELECT *, false AS is_new FROM cadastradas
UNION ALL BY NAME
SELECT * EXCLUDE (sistema, mat_sn), true AS is_new FROM new_registrations
