-- uses: flagged_billing_lines
SELECT alucod, espcod, CASE WHEN alucod % 5 = 0 THEN 'test' ELSE 'train' END AS split_name,
       bool_or(NOT is_paid)::INT AS is_behind
FROM flagged_billing_lines
WHERE is_valid AND mes_venc = 7 AND alucod IS NOT NULL AND espcod IS NOT NULL
GROUP BY alucod, espcod
