WITH RECURSIVE up AS (
  SELECT conta_azul_id AS category, conta_azul_id AS ancestor FROM fin_categories
  UNION
  SELECT up.category, p.conta_azul_id FROM up JOIN fin_categories c ON c.conta_azul_id = up.ancestor JOIN fin_categories p ON p.conta_azul_id = c.categoria_pai
),
dated AS (
  SELECT CAST(date_trunc('month', COALESCE(data_competencia, data_vencimento)) AS DATE) AS mes, categoria_uuid, tipo, valor
  FROM fin_events WHERE tipo IN ('RECEBER', 'PAGAR') AND COALESCE(data_competencia, data_vencimento) IS NOT NULL
),
sums AS (
  SELECT mes, ancestor AS categoria_uuid,
    COALESCE(SUM(valor) FILTER (tipo = 'RECEBER'), 0) AS receber, COALESCE(SUM(valor) FILTER (tipo = 'PAGAR'), 0) AS pagar
  FROM dated LEFT JOIN up ON up.category = dated.categoria_uuid GROUP BY ALL
)
SELECT mes, categoria_uuid, nome AS categoria_nome, receber, pagar, receber - pagar AS resultado
FROM sums LEFT JOIN fin_categories ON conta_azul_id = categoria_uuid
