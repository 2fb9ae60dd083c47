-- uses: student_group_profiles
SELECT * EXCLUDE (unidade_mkt, consultor, flag_unidade_alvo)
FROM student_group_profiles
WHERE level_name IN ('state', 'brand', 'network')
