-- uses: ceremony_dates
WITH pairs AS (
    SELECT ra, count(*) AS n_pairs, count(*) FILTER (trim(cpf, ' ') <> '' AND ceremony_on IS NOT NULL) AS n_sound
    FROM cadastradas JOIN ceremony_dates ON u_cpf IS NOT DISTINCT FROM cpf
    WHERE u_data_colacao_digital IS DISTINCT FROM ''
    GROUP BY ra
), holders AS (
    SELECT ra, count(DISTINCT [cpf]) AS n_cpfs FROM cadastradas GROUP BY ra
)
SELECT ra, n_pairs, n_sound, n_cpfs, CASE WHEN n_sound = 0 THEN 'no_sound_match' ELSE 'shared_ra' END AS concern
FROM pairs JOIN holders USING (ra)
WHERE n_sound = 0 OR n_cpfs > 1
