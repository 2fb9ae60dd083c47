SELECT *,
       NOT (caixa IS NOT DISTINCT FROM 'NÃO' AND base IS DISTINCT FROM 'CONVMENS') AS is_valid,
       coalesce(tempo_pagamento IN ('Pago até o vencimento', 'Pago mes', 'Isento'), false) AS is_paid,
       CASE WHEN NOT isnan(valor_mens) THEN valor_mens ELSE 0 END AS amount
FROM sit_financeira
