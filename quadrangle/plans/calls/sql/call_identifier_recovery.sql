-- uses: cpf_spellings
WITH callers AS (
    SELECT cpf, count(*) AS n_calls, count(DISTINCT spelling) AS n_spellings,
           count(*) FILTER (spelling IN (SELECT alucpf_weon FROM alunos)) AS n_exact
    FROM chamadas JOIN cpf_spellings ON spelling = contact_identifier
    GROUP BY cpf
), students AS (
    SELECT cpf, count(DISTINCT alucod) AS n_students
    FROM alunos JOIN cpf_spellings ON spelling = alucpf_weon
    GROUP BY cpf
)
SELECT callers.*, n_calls - n_exact AS n_recovered, n_students FROM callers JOIN students USING (cpf)
