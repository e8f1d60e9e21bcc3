SELECT conta_azul_id, tipo, pessoa_uuid, categoria_uuid, valor, data_competencia, data_vencimento, status, raw_payload
FROM fin_events
