SELECT date_trunc('month', COALESCE(ev.data_competencia, ev.data_vencimento))::DATE AS mes, ev.pessoa_uuid,
  p.nome AS chief_nome, p.documento AS chief_documento, cat.nome AS categoria_nome, cat.cls AS categoria_classificacao,
  CAST(SUM(ev.valor) AS DECIMAL(38,2)) AS valor_total, COUNT(*) AS qtd_eventos
FROM fin_events ev
  JOIN (SELECT conta_azul_id AS cid, nome, CASE WHEN regexp_matches(nome, '(descentraliz|fora.*sistema|extra.*conta)', 'is') THEN 'descentralizado' WHEN regexp_matches(nome, '(centraliz|repasse.*chief|chief.*centraliz)', 'is') THEN 'centralizado' ELSE 'outros' END AS cls FROM fin_categories) cat ON cat.cid = ev.categoria_uuid
  LEFT JOIN fin_people p ON p.conta_azul_id = ev.pessoa_uuid
WHERE ev.tipo = 'PAGAR' AND cat.cls IN ('centralizado', 'descentralizado')
  AND COALESCE(ev.data_competencia, ev.data_vencimento) IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
