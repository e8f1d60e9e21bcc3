WITH c AS (
  SELECT *, TRY_CAST(NULLIF(raw_payload->>'data_proxima_emissao', '') AS DATE) AS proxima_emissao,
            TRY_CAST(NULLIF(raw_payload->>'data_proximo_vencimento', '') AS DATE) AS proximo_vencimento,
            TRY_CAST(NULLIF(raw_payload->>'data_ultima_emissao', '') AS DATE) AS ultima_emissao
  FROM fin_contracts
)
SELECT c.conta_azul_id AS contrato_id, c.numero AS contrato_numero, c.cliente_uuid, c.cliente_nome,
  p.documento AS cliente_documento, c.valor_recorrente, c.proxima_emissao, c.proximo_vencimento, c.ultima_emissao,
  EXISTS (SELECT 1 FROM fin_invoices nf WHERE nf.contrato_uuid = c.conta_azul_id
          AND COALESCE(nf.data_competencia, nf.data_emissao) >= DATE '2025-09-30' - INTERVAL 30 DAY) AS nf_ciclo_atual
FROM c LEFT JOIN fin_people p ON p.conta_azul_id = c.cliente_uuid
WHERE upper(COALESCE(c.status, '')) = 'ATIVO' AND COALESCE(c.valor_recorrente, 0) > 0
  AND c.proxima_emissao >= DATE '2025-09-30' AND c.proxima_emissao <= DATE '2025-09-30' + INTERVAL 3 MONTH
