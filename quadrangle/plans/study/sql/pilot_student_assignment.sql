-- uses: students_with_consultants
SELECT * FROM students_with_consultants WHERE flag_unidade_alvo = 1
