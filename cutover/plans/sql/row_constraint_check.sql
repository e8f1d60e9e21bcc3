SELECT 'chief_profiles' AS table_name, 'email_not_null' AS rule, COUNT(*) FILTER (WHERE NOT (email IS NOT NULL)) AS violations FROM chief_profiles
UNION ALL SELECT 'chief_profiles', 'iqp_range', COUNT(*) FILTER (WHERE NOT (iqp_score BETWEEN 0 AND 100)) FROM chief_profiles
UNION ALL SELECT 'chief_profiles', 'status_length', COUNT(*) FILTER (WHERE NOT (length(status) <= 20)) FROM chief_profiles
UNION ALL SELECT 'chief_profiles', 'deleted_flag', COUNT(*) FILTER (WHERE NOT (deleted_at IS NULL OR is_deleted IS TRUE)) FROM chief_profiles
UNION ALL SELECT 'crm_deals', 'status_enum', COUNT(*) FILTER (WHERE NOT (status IN ('open', 'won', 'lost', 'deleted'))) FROM crm_deals
UNION ALL SELECT 'crm_deals', 'activities_nonneg', COUNT(*) FILTER (WHERE NOT (activities_count >= 0)) FROM crm_deals
UNION ALL SELECT 'lead_webhooks', 'kind_enum', COUNT(*) FILTER (WHERE NOT (kind IN ('mql_candidate', 'lp_lead', 'sales_op'))) FROM lead_webhooks
UNION ALL SELECT 'lead_webhooks', 'mql_key', COUNT(*) FILTER (WHERE NOT (kind <> 'mql_candidate' OR (cnpj IS NOT NULL AND person_name IS NOT NULL))) FROM lead_webhooks
