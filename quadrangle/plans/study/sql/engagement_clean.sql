SELECT alucod, cod_curso AS espcod, tipo_oferta,
       aluno_ativo, rematriculado, historico_academico_192, confirmou_horario, acesso_ava,
       CASE WHEN NOT isnan(engajamento_ac) THEN engajamento_ac END AS engajamento_ac,
       CASE WHEN NOT isnan(engajamento_academico) THEN engajamento_academico END AS engajamento_academico
FROM engajamento
WHERE presencial_ead = 'Presencial' AND alucod IS NOT NULL AND cod_curso IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY alucod, cod_curso) = 1
