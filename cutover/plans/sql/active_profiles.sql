SELECT id, name, email, status, enrichment_status, iqp_score, is_deleted,
  list_filter(list_transform(string_split(all_job_titles, ','), lambda x: trim(x)), lambda x: x <> '') AS all_job_titles,
  list_filter(list_transform(string_split(industries, ','), lambda x: trim(x)), lambda x: x <> '') AS industries
FROM chief_profiles WHERE status IN ('active', 'ativo', 'Active', 'ACTIVE')
