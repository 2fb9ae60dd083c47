-- uses: scholarship_status
SELECT count(DISTINCT alucod) AS n_students FROM scholarship_status
