-- uses: billing_summary
SELECT * EXCLUDE (funding_rank) FROM billing_summary WHERE funding_rank = 1
