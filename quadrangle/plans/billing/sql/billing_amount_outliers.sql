-- uses: flagged_billing_lines
SELECT alucod, espcod, base, mes_venc, valor_mens,
       median(amount) OVER (PARTITION BY espcod, base) AS usual_amount
FROM flagged_billing_lines
WHERE is_valid AND amount > 0 AND alucod IS NOT NULL AND espcod IS NOT NULL AND base IS NOT NULL
QUALIFY amount >= 20 * usual_amount
