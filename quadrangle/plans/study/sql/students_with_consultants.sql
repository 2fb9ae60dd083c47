-- uses: student_consolidation
SELECT *,
       (unidade_mkt IN ('[Alvorim] - TAQUIRELA/SP', '[Brisalto] - MORAVINTA/MG'))::INT AS flag_unidade_alvo,
       (('0x' || md5(concat('42:', alucod, ':', espcod))[:15])::BIGINT % 3 + 1)::INT AS consultor
FROM student_consolidation
