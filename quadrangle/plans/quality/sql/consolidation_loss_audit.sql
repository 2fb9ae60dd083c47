-- uses: billing_summary, engagement_clean, student_consolidation
WITH rules(rule_name, n_checked, n_dropped) AS (
    SELECT 'call_without_contact', count(*), count(*) FILTER (coalesce(contact_identifier, '') = '') FROM chamadas
    UNION ALL
    SELECT 'enrolment_blank_cpf', count(*), count(*) FILTER (alucpf_weon = '') FROM alunos
    UNION ALL
    SELECT 'grant_null_key', count(*), count(*) FILTER (semestre_bolsa IS NULL OR alucod IS NULL OR espcod IS NULL)
    FROM convenio
    UNION ALL
    SELECT 'billing_null_key', count(*), count(*) FILTER (alucod IS NULL OR espcod IS NULL OR bolsa_prioridade IS NULL)
    FROM sit_financeira WHERE mes_venc = 7
    UNION ALL
    SELECT 'billing_tied_top', count(*), count(*) FILTER (best_rank <> 1)
    FROM (SELECT min(funding_rank) AS best_rank FROM billing_summary GROUP BY alucod, espcod)
    UNION ALL
    SELECT 'engagement_bad_key', count(*), count(*) - (SELECT count(*) FROM engagement_clean)
    FROM engajamento WHERE presencial_ead = 'Presencial'
    UNION ALL
    SELECT 'student_without_campus', count(*), count(*) FILTER (unidade_mkt IS NULL) FROM student_consolidation
)
SELECT *, n_dropped / nullif(n_checked, 0) AS dropped_share FROM rules
