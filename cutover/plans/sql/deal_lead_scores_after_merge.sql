SELECT id, title, org_name, person_name, person_email, person_phone, status, stage_name, activities_count,
  notes_count, pts_empresa, pts_contato, pts_email, pts_telefone, pts_atividade, pts_titulo,
  pts_empresa + pts_contato + pts_email + pts_telefone + pts_atividade + pts_titulo AS lqs,
  email_type, phone_valid
FROM (
  SELECT *,
    CASE WHEN org_name IS NOT NULL AND org_name <> '' THEN 15 ELSE 0 END AS pts_empresa,
    CASE WHEN person_name IS NOT NULL AND person_name <> '' THEN 15 ELSE 0 END AS pts_contato,
    CASE WHEN email_type = 'corporate' THEN 40 WHEN email_type = 'personal' THEN 20
         WHEN phone_valid THEN 15 ELSE 0 END AS pts_email,
    CASE WHEN phone_valid THEN 10 ELSE 0 END AS pts_telefone,
    CASE WHEN COALESCE(activities_count, 0) > 0 OR notes_count > 0 THEN 10 ELSE 0 END AS pts_atividade,
    CASE WHEN title IS NOT NULL AND lower(title) NOT LIKE '%negócio%' AND lower(title) NOT LIKE '%negocio%'
              AND lower(title) NOT LIKE '%lead%' THEN 10 ELSE 0 END AS pts_titulo
  FROM (
    SELECT pipedrive_id AS id, title, org_name, person_name, person_email, person_phone, status, stage_name,
      activities_count,
      CAST(COALESCE(CASE WHEN json_type(notes) = 'ARRAY' THEN json_array_length(notes) END, 0) AS INTEGER) AS notes_count,
      CASE WHEN person_email IS NULL OR person_email = '' THEN 'none'
           WHEN regexp_matches(lower(person_email), '@(gmail|googlemail|hotmail|yahoo|outlook|live|icloud|msn|aol|protonmail|uol|bol|terra|ig|r7|globo|zipmail|oi\.com|superig|ibest)\.') THEN 'personal'
           ELSE 'corporate' END AS email_type,
      COALESCE(length(regexp_replace(regexp_replace(person_phone, '^\+?55', ''), '[^0-9]', '', 'g')) IN (10, 11), false) AS phone_valid
    FROM (SELECT d.pipedrive_id, d.title, d.org_name, d.person_name, d.person_email, d.person_phone, d.status,
      d.stage_name, d.activities_count, CASE WHEN s.id IS NOT NULL THEN s.notes ELSE d.notes END AS notes
    FROM crm_deals d LEFT JOIN deal_sources s ON s.id = d.pipedrive_id)
  )
)
