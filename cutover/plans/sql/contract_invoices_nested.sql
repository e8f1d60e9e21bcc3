SELECT ct.conta_azul_id AS contrato_id, ct.numero, COUNT(nf.conta_azul_id) AS invoice_count,
  COALESCE(list({'conta_azul_id': nf.conta_azul_id, 'status': nf.status,
                 'data': COALESCE(nf.data_competencia, nf.data_emissao), 'valor_total': nf.valor_total}
                ORDER BY COALESCE(nf.data_competencia, nf.data_emissao) ASC NULLS LAST, nf.conta_azul_id)
           FILTER (WHERE nf.conta_azul_id IS NOT NULL), []) AS invoices
FROM fin_contracts ct LEFT JOIN fin_invoices nf ON nf.contrato_uuid = ct.conta_azul_id
GROUP BY 1, 2
