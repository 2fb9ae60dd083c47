-- uses: student_group_profiles
SELECT * EXCLUDE (level_name, marca, uf, flag_unidade_alvo)
FROM student_group_profiles
WHERE level_name = 'portfolio' AND flag_unidade_alvo = 1
