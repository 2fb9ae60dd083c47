-- uses: student_group_profiles
SELECT * EXCLUDE (level_name, marca, uf, consultor)
FROM student_group_profiles
WHERE level_name = 'campus' AND flag_unidade_alvo = 1
