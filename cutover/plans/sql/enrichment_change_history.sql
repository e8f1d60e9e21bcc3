WITH winners AS (
  SELECT CAST(id AS BIGINT) AS chief_id, * EXCLUDE (id) FROM (
    SELECT DISTINCT id, source_name, enrichment_status, iqp_score,
      CASE WHEN source_name = 'primary' THEN attractiveness_score END AS attractiveness_score,
      resume_combined, all_job_titles, industries, headline_html, "BP_verification_notes"
    FROM profile_sources
    WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_name) = 1
), pairs AS (
  SELECT p.id, w.source_name, p AS old, w AS new FROM chief_profiles p JOIN winners w ON w.chief_id = p.id
), fields AS (
  SELECT id, source_name, unnest([
    {'f': 'enrichment_status', 'o': old.enrichment_status, 'n': new.enrichment_status},
    {'f': 'resume_combined', 'o': old.resume_combined, 'n': new.resume_combined},
    {'f': 'all_job_titles', 'o': old.all_job_titles, 'n': new.all_job_titles},
    {'f': 'industries', 'o': old.industries, 'n': new.industries},
    {'f': 'headline_html', 'o': old.headline_html, 'n': new.headline_html},
    {'f': 'BP_verification_notes', 'o': old."BP_verification_notes", 'n': new."BP_verification_notes"}
  ]) AS t FROM pairs
), numbers AS (
  SELECT id, source_name, unnest([
    {'f': 'iqp_score', 'o': CAST(old.iqp_score AS DOUBLE), 'n': CAST(new.iqp_score AS DOUBLE)},
    {'f': 'attractiveness_score', 'o': old.attractiveness_score, 'n': new.attractiveness_score}
  ]) AS t FROM pairs
)
SELECT id AS chief_id, t.f AS field_name, source_name AS source, t.o AS old_value, t.n AS new_value,
  CAST(NULL AS DOUBLE) AS old_number, CAST(NULL AS DOUBLE) AS new_number
FROM fields WHERE t.o IS DISTINCT FROM t.n
UNION ALL
SELECT id, t.f, source_name, NULL, NULL, t.o, t.n FROM numbers WHERE t.o IS DISTINCT FROM t.n
