SELECT * EXCLUDE (document),
       CASE WHEN json_type(document, '$.result') = 'ARRAY' THEN json_extract(document, '$.result[*]') END AS items
FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document FROM colacao_paginas)
