-- uses: graduation_sync
SELECT * FROM graduation_sync
