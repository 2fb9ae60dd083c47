-- uses: candidate_extract_stack
SELECT DISTINCT * EXCLUDE (source_extract, turno, polo, observacao) FROM candidate_extract_stack
