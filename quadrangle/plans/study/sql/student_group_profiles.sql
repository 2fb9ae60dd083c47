-- uses: students_with_consultants
SELECT CASE WHEN grouping(consultor) = 0 THEN 'portfolio'
            WHEN grouping(unidade_mkt) = 0 THEN 'campus'
            WHEN grouping(uf) = 0 THEN 'state'
            WHEN grouping(marca) = 0 THEN 'brand'
            ELSE 'network' END AS level_name,
       marca, uf, unidade_mkt, consultor,
       count(alucod) AS qtd_alunos,
       avg(ticket_medio) AS ticket_medio,
       CASE WHEN qtd_alunos > 0 THEN coalesce(sum(qtd_chamadas), 0) / qtd_alunos
            WHEN sum(qtd_chamadas) > 0 THEN 'inf'::DOUBLE END AS cr_unidade,
       count(alucod) FILTER (bolsa_aluno = '100%BOLSISTA') AS bolsista,
       count(alucod) FILTER (bolsa_aluno = 'FIES') AS fies,
       count(alucod) FILTER (bolsa_aluno = 'PEP') AS pep,
       count(alucod) FILTER (bolsa_aluno = 'PAGANTE') AS pagante,
       bolsista / nullif(qtd_alunos, 0) AS perc_bolsista,
       fies / nullif(qtd_alunos, 0) AS perc_fies,
       pep / nullif(qtd_alunos, 0) AS perc_pep,
       pagante / nullif(qtd_alunos, 0) AS perc_pagante,
       count(alucod) FILTER (fase_curso = 'CALOURO') AS calouro,
       count(alucod) FILTER (fase_curso = 'VETERANO') AS veterano,
       count(alucod) FILTER (fase_curso = 'FORMANDO') AS formando,
       count(alucod) FILTER (fase_curso = 'FORMADO') AS formado,
       calouro / nullif(qtd_alunos, 0) AS perc_calouro,
       veterano / nullif(qtd_alunos, 0) AS perc_veterano,
       formando / nullif(qtd_alunos, 0) AS perc_formando,
       formado / nullif(qtd_alunos, 0) AS perc_formado,
       sum(mens_adimplente) / nullif(sum(mens_total), 0) AS perc_ina,
       flag_unidade_alvo
FROM students_with_consultants
WHERE unidade_mkt IS NOT NULL
GROUP BY GROUPING SETS (
    (unidade_mkt, flag_unidade_alvo, consultor), (unidade_mkt, flag_unidade_alvo), (marca, uf), (marca), ()
)
HAVING count(*) > 0
