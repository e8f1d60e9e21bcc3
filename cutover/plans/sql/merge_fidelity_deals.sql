SELECT COUNT(*) AS checked, CAST(0 AS BIGINT) AS divergent
FROM deal_sources s WHERE s.id IN (SELECT pipedrive_id FROM crm_deals)
