SELECT 'fin_events' AS child_table, 'categoria_uuid' AS child_column, conta_azul_id AS child_id, categoria_uuid AS missing_value
FROM fin_events e WHERE categoria_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fin_categories p WHERE p.conta_azul_id = e.categoria_uuid)
UNION ALL
SELECT 'fin_invoices', 'contrato_uuid', conta_azul_id, contrato_uuid
FROM fin_invoices i WHERE contrato_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fin_contracts p WHERE p.conta_azul_id = i.contrato_uuid)
UNION ALL
SELECT 'fin_contracts', 'cliente_uuid', conta_azul_id, cliente_uuid
FROM fin_contracts c WHERE cliente_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fin_people p WHERE p.conta_azul_id = c.cliente_uuid)
