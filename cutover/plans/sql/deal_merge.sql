SELECT d.id, d.pipedrive_id, d.title, d.status, d.stage_name, d.value, d.org_name, d.person_name,
  d.person_email, d.person_phone, d.activities_count,
  CASE WHEN s.id IS NOT NULL THEN s.notes ELSE d.notes END AS notes,
  CASE WHEN s.id IS NOT NULL THEN s.files ELSE d.files END AS files,
  CASE WHEN s.id IS NOT NULL THEN s.origem_oportunidade ELSE d.origem_oportunidade END AS origem_oportunidade,
  CASE WHEN s.id IS NOT NULL THEN s.utm_source ELSE d.utm_source END AS utm_source,
  d.label_ids, d.added_at, d.created_at, d.updated_at
FROM crm_deals d LEFT JOIN deal_sources s ON s.id = d.pipedrive_id
