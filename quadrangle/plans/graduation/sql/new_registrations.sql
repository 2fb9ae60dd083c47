-- uses: graduation_candidates
SELECT * FROM graduation_candidates c
WHERE secretarioacademico IS NOT NULL AND NOT EXISTS (FROM cadastradas r WHERE r.ra IS NOT DISTINCT FROM c.ra)
