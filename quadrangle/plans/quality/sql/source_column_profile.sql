WITH cells AS (
    SELECT 'alunos' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM alunos) ON COLUMNS(*))
    UNION ALL SELECT 'chamadas', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM chamadas) ON COLUMNS(*))
    UNION ALL SELECT 'convenio', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM convenio) ON COLUMNS(*))
    UNION ALL SELECT 'sit_financeira', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM sit_financeira) ON COLUMNS(*))
    UNION ALL SELECT 'unidades', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM unidades) ON COLUMNS(*))
    UNION ALL SELECT 'engajamento', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM engajamento) ON COLUMNS(*))
), sizes(table_name, n_rows) AS (
    SELECT 'alunos', count(*) FROM alunos
    UNION ALL SELECT 'chamadas', count(*) FROM chamadas
    UNION ALL SELECT 'convenio', count(*) FROM convenio
    UNION ALL SELECT 'sit_financeira', count(*) FROM sit_financeira
    UNION ALL SELECT 'unidades', count(*) FROM unidades
    UNION ALL SELECT 'engajamento', count(*) FROM engajamento
), declared AS (
    SELECT table_name, column_name, data_type, n_rows FROM information_schema.columns JOIN sizes USING (table_name)
), frequencies AS (
    SELECT d.table_name, column_name,
           CASE WHEN data_type = 'DOUBLE' AND value = '-0.0' THEN '0.0' ELSE value END AS shown, count(*) AS n
    FROM declared d JOIN cells c ON c.table_name = d.table_name AND c.name = d.column_name
    WHERE NOT (data_type = 'DOUBLE' AND value LIKE '%nan')
    GROUP BY ALL
)
SELECT table_name, column_name, n_rows, (n_rows - coalesce(sum(n), 0))::BIGINT AS n_null,
       coalesce(sum(n) FILTER (regexp_full_match(shown, ' *')), 0)::BIGINT AS n_blank,
       count(shown) AS n_distinct, coalesce(max(n), 0) AS n_top
FROM declared LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, n_rows
