-- uses: billing_summary
SELECT (row_number() OVER (ORDER BY alucod, espcod, bolsa_prioridade))::INT AS row_no, * EXCLUDE (funding_rank)
FROM billing_summary
QUALIFY row_no <= 50
