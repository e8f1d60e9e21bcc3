WITH pu AS (
  SELECT 1 AS prio, id, enrichment_status, iqp_score, attractiveness_score, resume_combined,
         all_job_titles, industries, headline_html, "BP_verification_notes"
  FROM profile_sources WHERE source_name = 'primary'
  UNION ALL
  SELECT 2, id, enrichment_status, iqp_score, CAST(NULL AS DOUBLE), resume_combined,
         all_job_titles, industries, headline_html, "BP_verification_notes"
  FROM profile_sources WHERE source_name = 'secondary'
), w AS (SELECT DISTINCT ON (id) * FROM (SELECT DISTINCT * FROM pu) ORDER BY id, prio),
k AS (
  SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS k, * FROM w
)
SELECT t.id, t.name, t.email, t.phone, t.status, t.created_at, t.updated_at,
  CASE WHEN k.k IS NOT NULL THEN k.enrichment_status ELSE t.enrichment_status END AS enrichment_status,
  t.vectorization_status,
  CASE WHEN k.k IS NOT NULL THEN k.iqp_score ELSE t.iqp_score END AS iqp_score,
  CASE WHEN k.k IS NOT NULL THEN k.attractiveness_score ELSE t.attractiveness_score END AS attractiveness_score,
  CASE WHEN k.k IS NOT NULL THEN k.resume_combined ELSE t.resume_combined END AS resume_combined,
  CASE WHEN k.k IS NOT NULL THEN k.all_job_titles ELSE t.all_job_titles END AS all_job_titles,
  CASE WHEN k.k IS NOT NULL THEN k.industries ELSE t.industries END AS industries,
  CASE WHEN k.k IS NOT NULL THEN k.headline_html ELSE t.headline_html END AS headline_html,
  CASE WHEN k.k IS NOT NULL THEN k."BP_verification_notes" ELSE t."BP_verification_notes" END AS "BP_verification_notes",
  t.is_deleted, t.deleted_at, t.needs_re_enrichment
FROM chief_profiles t LEFT JOIN k ON k.k = t.id
