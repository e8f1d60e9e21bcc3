SELECT COUNT(*) AS source_keys,
       COUNT(*) FILTER (WHERE id IN (SELECT pipedrive_id FROM crm_deals)) AS matched,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crm_deals d WHERE d.pipedrive_id = s.id)) AS discarded
FROM deal_sources s
