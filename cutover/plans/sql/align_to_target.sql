SELECT id, name, email, enrichment_status, iqp_score, resume_combined, 'pending' AS vectorization_status,
  false AS is_deleted, updated_at
FROM profile_sources
