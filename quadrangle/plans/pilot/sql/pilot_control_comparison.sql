-- uses: enrolment_master, pilot_matched_controls
WITH measured AS (
    UNPIVOT (
        SELECT alucod, espcod, qtd_chamadas::DOUBLE AS calls, ticket_medio AS fee, engajamento_academico AS engagement,
               (sit_fin = 'Adimplente')::DOUBLE AS paid_up
        FROM enrolment_master
    ) ON calls, fee, engagement, paid_up INTO NAME measure VALUE x
)
SELECT m.unidade_mkt, p.measure, count(*) AS n_pairs, avg(p.x) AS pilot_mean, avg(c.x) AS control_mean,
       (pilot_mean - control_mean) / nullif(sqrt((var_samp(p.x) + var_samp(c.x)) / 2), 0) AS standardised_difference
FROM pilot_matched_controls m
JOIN measured p ON p.alucod = m.alucod AND p.espcod = m.espcod
JOIN measured c ON c.alucod = m.control_alucod AND c.espcod = m.espcod AND c.measure = p.measure
GROUP BY m.unidade_mkt, p.measure
