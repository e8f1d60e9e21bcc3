SELECT ev.conta_azul_id AS evento_id, CAST(NULL AS VARCHAR) AS parcela_id, CAST(NULL AS VARCHAR) AS venda_id,
  ev.pessoa_uuid, p.nome AS cliente_nome, p.documento AS cliente_documento, ev.descricao, ev.valor AS valor_evento,
  CAST(COALESCE(CAST(ev.raw_payload->>'pago' AS DECIMAL(38,2)), 0) AS DECIMAL(38,2)) AS valor_pago,
  CAST(COALESCE(CAST(ev.raw_payload->>'nao_pago' AS DECIMAL(38,2)), ev.valor) AS DECIMAL(38,2)) AS valor_aberto,
  ev.data_vencimento, CAST(DATE '2025-09-30' - ev.data_vencimento AS INTEGER) AS dias_atraso,
  CASE WHEN ev.data_vencimento >= DATE '2025-09-30' - INTERVAL 30 DAY THEN '0-30'
       WHEN ev.data_vencimento >= DATE '2025-09-30' - INTERVAL 60 DAY THEN '31-60'
       WHEN ev.data_vencimento >= DATE '2025-09-30' - INTERVAL 90 DAY THEN '61-90'
       ELSE '90+' END AS faixa_aging
FROM fin_events ev LEFT JOIN fin_people p ON p.conta_azul_id = ev.pessoa_uuid
WHERE ev.tipo = 'RECEBER' AND ev.status = 'OVERDUE' AND ev.data_vencimento IS NOT NULL
  AND COALESCE(CAST(ev.raw_payload->>'nao_pago' AS DECIMAL(38,2)), ev.valor) > 0
