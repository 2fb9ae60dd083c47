-- uses: flagged_billing_lines
SELECT * EXCLUDE (is_valid, is_paid, amount),
       is_valid::INT AS valid, (is_valid AND is_paid)::INT AS paid, (is_valid AND NOT is_paid)::INT AS unpaid,
       CASE WHEN is_valid THEN amount ELSE 0 END AS billed_amount,
       CASE WHEN is_valid AND NOT is_paid THEN amount ELSE 0 END AS unpaid_amount
FROM flagged_billing_lines
