-- uses: calls_per_contact
SELECT iunicodempresa,
       (row_number() OVER (campus ORDER BY qtd_chamadas DESC, contact_identifier))::INT AS caller_rank,
       contact_identifier, qtd_chamadas, qtd_chamadas / sum(qtd_chamadas) OVER campus AS call_share
FROM (SELECT DISTINCT iunicodempresa, alucpf_weon FROM alunos WHERE iunicodempresa IS NOT NULL)
JOIN calls_per_contact ON contact_identifier = alucpf_weon
WINDOW campus AS (PARTITION BY iunicodempresa)
QUALIFY caller_rank <= 10
