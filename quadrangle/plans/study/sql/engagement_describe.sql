WITH names(column_name) AS (
    VALUES ('alucod'), ('aluno_ativo'), ('rematriculado'), ('historico_academico_192'), ('confirmou_horario'),
           ('acesso_ava'), ('engajamento_ac'), ('engajamento_academico')
), cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (cod_curso, presencial_ead, tipo_oferta))::DOUBLE FROM engajamento)
    ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM names LEFT JOIN (FROM cells WHERE NOT isnan(x)) USING (column_name)
GROUP BY column_name
