SELECT ct.conta_azul_id AS contrato_id, ct.numero AS contrato_numero, ct.cliente_uuid, ct.cliente_nome,
  ct.data_inicio, ct.data_fim, ct.valor_total AS valor_contrato, ct.valor_recorrente,
  CAST(COALESCE(SUM(nf.valor_total), 0) AS DECIMAL(38,2)) AS faturamento_realizado,
  COUNT(nf.conta_azul_id) AS qtd_nfs,
  MIN(COALESCE(nf.data_competencia, nf.data_emissao)) AS primeira_nf,
  MAX(COALESCE(nf.data_competencia, nf.data_emissao)) AS ultima_nf
FROM fin_contracts ct LEFT JOIN fin_invoices nf
  ON nf.contrato_uuid = ct.conta_azul_id AND COALESCE(nf.status, '') NOT IN ('CANCELADA','CANCELLED','INUTILIZADA','INUTILIZED','REJEITADA','REJECTED','NEGADA','NEGATED')
GROUP BY ALL
