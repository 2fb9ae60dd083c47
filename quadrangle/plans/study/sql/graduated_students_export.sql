-- uses: student_consolidation
SELECT * FROM student_consolidation WHERE fase_curso = 'FORMADO'
