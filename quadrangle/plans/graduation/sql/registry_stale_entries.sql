-- uses: distinct_candidates
SELECT ra, min(dataimportacao) AS registered_on,
       bool_or(EXISTS (FROM distinct_candidates c WHERE c.cpf = r.cpf AND c.cpf <> '')) AS cpf_still_listed
FROM cadastradas r
WHERE ra IS NOT NULL AND NOT EXISTS (FROM distinct_candidates c WHERE c.ra = r.ra)
GROUP BY ra
HAVING count(*) FILTER (ativo = 1) = 0
