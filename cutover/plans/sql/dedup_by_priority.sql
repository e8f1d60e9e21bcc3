WITH pu AS (
  SELECT CAST(1 AS SMALLINT) AS prio, id, enrichment_status, iqp_score, attractiveness_score, resume_combined,
         all_job_titles, industries, headline_html, "BP_verification_notes"
  FROM profile_sources WHERE source_name = 'primary'
  UNION ALL
  SELECT CAST(2 AS SMALLINT), id, enrichment_status, iqp_score, CAST(NULL AS DOUBLE), resume_combined,
         all_job_titles, industries, headline_html, "BP_verification_notes"
  FROM profile_sources WHERE source_name = 'secondary'
), d AS (SELECT DISTINCT * FROM pu)
SELECT DISTINCT ON (id) * FROM d ORDER BY id, prio
