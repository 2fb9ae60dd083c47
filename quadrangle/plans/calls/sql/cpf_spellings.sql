SELECT spelling, lpad(digits, 11, '0') AS cpf
FROM (
    SELECT spelling, regexp_replace(spelling, '[. -]', '', 'g') AS digits
    FROM (SELECT contact_identifier AS spelling FROM chamadas UNION SELECT alucpf_weon FROM alunos)
)
WHERE regexp_full_match(digits, '[0-9]{1,11}') AND NOT regexp_full_match(digits, '0+')
