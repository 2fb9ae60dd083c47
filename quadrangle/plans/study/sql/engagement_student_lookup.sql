-- uses: engagement_clean
SELECT * FROM engagement_clean WHERE alucod = (SELECT min(alucod) FROM engagement_clean)
