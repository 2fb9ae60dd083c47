SELECT 'pres_201' AS source_extract, * FROM pres_201
UNION ALL BY NAME SELECT 'ead_192' AS source_extract, * FROM ead_192
UNION ALL BY NAME SELECT 'ead_201' AS source_extract, * FROM ead_201
