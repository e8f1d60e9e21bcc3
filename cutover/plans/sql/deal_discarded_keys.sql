SELECT s.id, s.title, s.updated_at
FROM deal_sources s
WHERE NOT EXISTS (SELECT 1 FROM crm_deals d WHERE d.pipedrive_id = s.id)
