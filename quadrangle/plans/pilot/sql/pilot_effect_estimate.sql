-- uses: enrolment_master, engagement_clean, flagged_billing_lines
WITH april AS (
    SELECT alucod, espcod, bolsa_prioridade AS funding,
           coalesce(avg(amount) FILTER (is_valid), 0)::DECIMAL(30, 6) AS fee
    FROM flagged_billing_lines
    WHERE mes_venc = 4 AND bolsa_prioridade IS NOT NULL
    GROUP BY alucod, espcod, bolsa_prioridade
    QUALIFY row_number() OVER (PARTITION BY alucod, espcod ORDER BY fee DESC, funding) = 1
),
enrolments AS (
    SELECT alucod, espcod, alucpf_weon, fase_curso, fee,
           unidade_mkt IN ('[Alvorim] - TAQUIRELA/SP', '[Brisalto] - MORAVINTA/MG') AS is_pilot,
           CASE WHEN sit_bolsa = '100%Bolsista' THEN 'full' WHEN funding = 'FIES' THEN 'FIES'
                WHEN funding LIKE 'PEP%' THEN 'PEP' ELSE 'paying' END AS funding_class
    FROM enrolment_master JOIN april USING (alucod, espcod)
),
pairs AS (
    SELECT p.alucod, espcod, c.alucod AS control
    FROM (FROM enrolments WHERE is_pilot) p
    JOIN (FROM enrolments WHERE NOT is_pilot) c USING (espcod, fase_curso, funding_class)
    QUALIFY row_number() OVER (PARTITION BY p.alucod, espcod ORDER BY abs(p.fee - c.fee), c.alucod) = 1
),
outcomes(outcome_name, alucod, espcod, earlier, later) AS (
    SELECT 'calls', alucod, espcod,
           count(DISTINCT call_id) FILTER (started_at >= '2020-01-01' AND started_at < '2020-05-01') / 4,
           count(DISTINCT call_id) FILTER (started_at >= '2020-05-01' AND started_at < '2020-08-01') / 3
    FROM enrolments LEFT JOIN chamadas ON contact_identifier = alucpf_weon
    WHERE alucpf_weon <> '00000000000'
    GROUP BY alucod, espcod
    UNION ALL
    SELECT 'arrears', alucod, espcod, avg((NOT is_paid)::INT) FILTER (mes_venc BETWEEN 1 AND 4),
           avg((NOT is_paid)::INT) FILTER (mes_venc BETWEEN 5 AND 7)
    FROM flagged_billing_lines WHERE is_valid GROUP BY alucod, espcod
    UNION ALL
    SELECT 'reenrolment', e.alucod, e.espcod, 0, rematriculado
    FROM enrolments e JOIN engagement_clean g ON g.alucod = e.alucod AND g.espcod = e.espcod::VARCHAR
    WHERE rematriculado IN (0, 1)
),
gains AS (
    SELECT p.outcome_name, control, pairs.espcod, p.earlier AS p0, p.later AS p1, c.earlier AS c0, c.later AS c1,
           (p1 - p0) - (c1 - c0) AS gain, gain - avg(gain) OVER (PARTITION BY p.outcome_name) AS residual
    FROM pairs
    JOIN outcomes p ON p.alucod = pairs.alucod AND p.espcod = pairs.espcod
    JOIN outcomes c ON c.alucod = control AND c.espcod = pairs.espcod AND c.outcome_name = p.outcome_name
    WHERE gain IS NOT NULL
),
clustered AS (SELECT *, sum(residual) OVER (PARTITION BY outcome_name, control, espcod) AS shared FROM gains)
SELECT outcome_name, count(gain) AS n_pairs, avg(p0) AS pilot_before, avg(p1) AS pilot_after,
       avg(c0) AS control_before, avg(c1) AS control_after, avg(gain) AS effect,
       sqrt(abs(sum(residual * shared))) / count(gain) AS std_error
FROM (VALUES ('calls'), ('arrears'), ('reenrolment')) names(outcome_name) LEFT JOIN clustered USING (outcome_name)
GROUP BY outcome_name
