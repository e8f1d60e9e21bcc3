SELECT conta_azul_id AS contrato_id, numero AS contrato_numero, cliente_uuid, cliente_nome, periodicidade,
  data_inicio, data_fim, valor_recorrente, status
FROM fin_contracts
WHERE COALESCE(valor_recorrente, 0) > 0 AND (data_fim IS NULL OR data_fim >= DATE '2025-09-30')
  AND COALESCE(upper(status), '') NOT IN ('CANCELADO', 'CANCELLED', 'ENCERRADO', 'FINALIZADO', 'INATIVO')
