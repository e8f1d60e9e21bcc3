SELECT nf.cliente_uuid, p.nome AS cliente_nome, p.documento AS cliente_documento,
  CAST(SUM(nf.valor_total) AS DECIMAL(38,2)) AS receita_12m, COUNT(*) AS qtd_nfs,
  MIN(COALESCE(nf.data_competencia, nf.data_emissao)) AS primeira_nf,
  MAX(COALESCE(nf.data_competencia, nf.data_emissao)) AS ultima_nf
FROM fin_invoices nf LEFT JOIN fin_people p ON p.conta_azul_id = nf.cliente_uuid
WHERE nf.cliente_uuid IS NOT NULL AND COALESCE(nf.data_competencia, nf.data_emissao) >= DATE '2025-09-30' - INTERVAL 1 YEAR
  AND COALESCE(nf.status, '') NOT IN ('CANCELADA','CANCELLED','INUTILIZADA','INUTILIZED','REJEITADA','REJECTED','NEGADA','NEGATED')
GROUP BY 1, 2, 3
