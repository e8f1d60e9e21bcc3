WITH rc AS (
  SELECT date_trunc('month', COALESCE(data_competencia, data_emissao))::DATE AS mes, SUM(valor_total) AS v
  FROM fin_invoices WHERE COALESCE(data_competencia, data_emissao) IS NOT NULL AND COALESCE(status, '') NOT IN ('CANCELADA','CANCELLED','INUTILIZADA','INUTILIZED','REJEITADA','REJECTED','NEGADA','NEGATED')
  GROUP BY 1
), rpc AS (
  SELECT date_trunc('month', COALESCE(ev.data_competencia, ev.data_vencimento))::DATE AS mes, SUM(ev.valor) AS v
  FROM fin_events ev JOIN (SELECT conta_azul_id AS cid, CASE WHEN regexp_matches(nome, '(descentraliz|fora.*sistema|extra.*conta)', 'is') THEN 'descentralizado' WHEN regexp_matches(nome, '(centraliz|repasse.*chief|chief.*centraliz)', 'is') THEN 'centralizado' ELSE 'outros' END AS cls FROM fin_categories) cat ON cat.cid = ev.categoria_uuid
  WHERE ev.tipo = 'PAGAR' AND cat.cls = 'centralizado' AND COALESCE(ev.data_competencia, ev.data_vencimento) IS NOT NULL
  GROUP BY 1
), rcx AS (
  SELECT date_trunc('month', data_competencia)::DATE AS mes, SUM(CAST(raw_payload->>'pago' AS DECIMAL(38,2))) AS v
  FROM fin_events WHERE tipo = 'RECEBER' AND status = 'ACQUITTED' AND data_competencia IS NOT NULL
    AND raw_payload->>'pago' IS NOT NULL
  GROUP BY 1
), rpx AS (
  SELECT date_trunc('month', ev.data_competencia)::DATE AS mes, SUM(CAST(ev.raw_payload->>'pago' AS DECIMAL(38,2))) AS v
  FROM fin_events ev JOIN (SELECT conta_azul_id AS cid, CASE WHEN regexp_matches(nome, '(descentraliz|fora.*sistema|extra.*conta)', 'is') THEN 'descentralizado' WHEN regexp_matches(nome, '(centraliz|repasse.*chief|chief.*centraliz)', 'is') THEN 'centralizado' ELSE 'outros' END AS cls FROM fin_categories) cat ON cat.cid = ev.categoria_uuid
  WHERE ev.tipo = 'PAGAR' AND ev.status = 'ACQUITTED' AND cat.cls = 'centralizado' AND ev.data_competencia IS NOT NULL
    AND ev.raw_payload->>'pago' IS NOT NULL
  GROUP BY 1
), m AS (SELECT mes FROM rc UNION SELECT mes FROM rpc UNION SELECT mes FROM rcx UNION SELECT mes FROM rpx)
SELECT m.mes,
  CAST(COALESCE(rc.v, 0) AS DECIMAL(38,2)) AS receita_competencia,
  CAST(COALESCE(rpc.v, 0) AS DECIMAL(38,2)) AS repasse_competencia,
  CAST(COALESCE(rc.v, 0) - COALESCE(rpc.v, 0) AS DECIMAL(38,2)) AS comissao_competencia,
  CAST(COALESCE(rcx.v, 0) AS DECIMAL(38,2)) AS receita_caixa,
  CAST(COALESCE(rpx.v, 0) AS DECIMAL(38,2)) AS repasse_caixa,
  CAST(COALESCE(rcx.v, 0) - COALESCE(rpx.v, 0) AS DECIMAL(38,2)) AS comissao_caixa
FROM m LEFT JOIN rc ON rc.mes = m.mes LEFT JOIN rpc ON rpc.mes = m.mes
  LEFT JOIN rcx ON rcx.mes = m.mes LEFT JOIN rpx ON rpx.mes = m.mes
