-- uses: scholarship_status
SELECT alucod, espcod, b.percentual_bolsa AS percent_before, a.percentual_bolsa AS percent_after,
       CASE WHEN b.semestre_bolsa IS NULL THEN 'gained'
            WHEN a.semestre_bolsa IS NULL THEN 'lost'
            WHEN NOT coalesce(isfinite(percent_before) AND isfinite(percent_after), false) THEN 'unknown'
            WHEN round(percent_after, 6) > round(percent_before, 6) THEN 'raised'
            WHEN round(percent_after, 6) < round(percent_before, 6) THEN 'cut'
            ELSE 'same' END AS change_type,
       b.sit_bolsa IS NOT DISTINCT FROM '100%Bolsista' AND a.sit_bolsa IS DISTINCT FROM '100%Bolsista' AS lost_full
FROM (FROM scholarship_status WHERE semestre_bolsa = '2019.2') b
FULL JOIN (FROM scholarship_status WHERE semestre_bolsa = '2020.1') a USING (alucod, espcod)
