-- uses: monthly_status_moves
SELECT mes_venc, from_status, to_status, count(*) AS n_enrolments,
       count(*) / sum(count(*)) OVER (PARTITION BY mes_venc, from_status) AS move_share
FROM monthly_status_moves
WHERE mes_venc < 7
GROUP BY mes_venc, from_status, to_status
