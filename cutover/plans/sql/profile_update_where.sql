SELECT id, name, email, phone, status, created_at, updated_at,
  CASE WHEN iqp_score IS NULL AND is_deleted IS NOT TRUE THEN 'pending' ELSE enrichment_status END AS enrichment_status,
  vectorization_status, iqp_score, attractiveness_score, resume_combined, all_job_titles, industries, headline_html,
  "BP_verification_notes", is_deleted, deleted_at,
  CASE WHEN iqp_score IS NULL AND is_deleted IS NOT TRUE THEN true ELSE needs_re_enrichment END AS needs_re_enrichment
FROM chief_profiles
