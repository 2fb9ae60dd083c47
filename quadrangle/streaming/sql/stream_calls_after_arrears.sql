-- uses: flagged_billing_lines, timed_calls
SELECT DISTINCT alucod, espcod, loaded_at AS notice_at, call_id, started_at
FROM flagged_billing_lines
JOIN alunos USING (alucod, espcod)
JOIN timed_calls ON contact_identifier = alucpf_weon
WHERE is_valid AND NOT is_paid AND started_at >= loaded_at AND started_at < loaded_at + INTERVAL 7 DAYS
