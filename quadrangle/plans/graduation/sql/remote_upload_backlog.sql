-- uses: distinct_candidates
SELECT c.ra, c.mat_sn, min(r.dataimportacao) AS registered_on,
       (DATE '2020-07-31' - registered_on)::INT AS days_waiting,
       bool_or(EXISTS (FROM colacao WHERE u_cpf = c.cpf AND u_cpf <> '')) AS cpf_in_remote
FROM distinct_candidates c JOIN cadastradas r ON r.ra = c.ra
WHERE c.mat_sn IS NOT NULL AND NOT EXISTS (FROM colacao WHERE u_ra = c.mat_sn)
GROUP BY c.ra, c.mat_sn
