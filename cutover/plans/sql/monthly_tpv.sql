WITH r AS (
  SELECT date_trunc('month', COALESCE(data_competencia, data_emissao))::DATE AS mes, SUM(valor_total) AS v
  FROM fin_invoices WHERE COALESCE(data_competencia, data_emissao) IS NOT NULL AND COALESCE(status, '') NOT IN ('CANCELADA','CANCELLED','INUTILIZADA','INUTILIZED','REJEITADA','REJECTED','NEGADA','NEGATED')
  GROUP BY 1
), d AS (
  SELECT date_trunc('month', COALESCE(ev.data_competencia, ev.data_vencimento))::DATE AS mes, SUM(ev.valor) AS v
  FROM fin_events ev JOIN (SELECT conta_azul_id AS cid, CASE WHEN regexp_matches(nome, '(descentraliz|fora.*sistema|extra.*conta)', 'is') THEN 'descentralizado' WHEN regexp_matches(nome, '(centraliz|repasse.*chief|chief.*centraliz)', 'is') THEN 'centralizado' ELSE 'outros' END AS cls FROM fin_categories) cat ON cat.cid = ev.categoria_uuid
  WHERE ev.tipo = 'PAGAR' AND cat.cls = 'descentralizado' AND COALESCE(ev.data_competencia, ev.data_vencimento) IS NOT NULL
  GROUP BY 1
), m AS (SELECT mes FROM r UNION SELECT mes FROM d)
SELECT m.mes, CAST(COALESCE(r.v, 0) AS DECIMAL(38,2)) AS receita_centralizada,
  CAST(COALESCE(d.v, 0) AS DECIMAL(38,2)) AS valor_descentralizado,
  CAST(COALESCE(r.v, 0) + COALESCE(d.v, 0) AS DECIMAL(38,2)) AS tpv_total
FROM m LEFT JOIN r ON r.mes = m.mes LEFT JOIN d ON d.mes = m.mes
