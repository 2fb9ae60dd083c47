WITH listings AS (
    SELECT iunicodempresa, alucod, espcod,
           EXISTS (FROM chamadas c WHERE c.contact_identifier = a.alucpf_weon AND c.contact_identifier <> '') AS calls,
           EXISTS (FROM convenio g WHERE g.alucod = a.alucod AND g.espcod = a.espcod) AS grants,
           EXISTS (FROM sit_financeira b WHERE b.alucod = a.alucod AND b.espcod = a.espcod AND mes_venc = 7) AS billing,
           EXISTS (FROM engajamento e WHERE e.alucod = a.alucod AND e.cod_curso = a.espcod::VARCHAR) AS engagement
    FROM alunos a
    WHERE iunicodempresa IS NOT NULL AND alucod IS NOT NULL AND espcod IS NOT NULL
), enrolments AS (
    SELECT * REPLACE (bool_or(calls) AS calls) FROM listings GROUP BY ALL
)
SELECT iunicodempresa, count(*) AS n_enrolments,
       count(*) FILTER (calls) AS n_with_calls, count(*) FILTER (grants) AS n_with_grants,
       count(*) FILTER (billing) AS n_with_billing, count(*) FILTER (engagement) AS n_with_engagement,
       count(*) FILTER (NOT (calls OR grants OR billing OR engagement)) AS n_with_none
FROM enrolments
GROUP BY iunicodempresa
