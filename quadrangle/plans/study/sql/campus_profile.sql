-- uses: student_group_profiles
SELECT * EXCLUDE (level_name, marca, uf, consultor, flag_unidade_alvo)
FROM student_group_profiles
WHERE level_name = 'campus'
