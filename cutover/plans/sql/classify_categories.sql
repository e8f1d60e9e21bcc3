SELECT conta_azul_id, nome, tipo, CASE WHEN regexp_matches(nome, '(descentraliz|fora.*sistema|extra.*conta)', 'is') THEN 'descentralizado' WHEN regexp_matches(nome, '(centraliz|repasse.*chief|chief.*centraliz)', 'is') THEN 'centralizado' ELSE 'outros' END AS classificacao FROM fin_categories
