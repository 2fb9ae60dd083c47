-- uses: engagement_clean
SELECT alucod, espcod,
       CASE WHEN rematriculado IS NULL OR rematriculado NOT IN (0, 1) THEN 'unlabelled'
            WHEN alucod % 5 = 0 THEN 'test'
            ELSE 'train' END AS split_name,
       rematriculado
FROM engagement_clean
