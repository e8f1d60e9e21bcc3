WITH rows AS (SELECT DISTINCT * EXCLUDE (updated_at, name, email) FROM profile_sources),
pairs AS (
  SELECT p.id AS chief_id, a, b FROM rows a JOIN rows b ON a.id = b.id AND a.source_name = 'primary' AND b.source_name = 'secondary'
  JOIN chief_profiles p ON regexp_full_match(a.id, '[0-9]+') AND TRY_CAST(a.id AS BIGINT) = p.id
),
fields AS (
  SELECT chief_id, 'enrichment_status' AS field_name, CAST(a."enrichment_status" AS VARCHAR) AS current_value, CAST(b."enrichment_status" AS VARCHAR) AS incoming_value FROM pairs
  UNION ALL
  SELECT chief_id, 'iqp_score' AS field_name, CAST(a."iqp_score" AS VARCHAR) AS current_value, CAST(b."iqp_score" AS VARCHAR) AS incoming_value FROM pairs
  UNION ALL
  SELECT chief_id, 'resume_combined' AS field_name, CAST(a."resume_combined" AS VARCHAR) AS current_value, CAST(b."resume_combined" AS VARCHAR) AS incoming_value FROM pairs
  UNION ALL
  SELECT chief_id, 'all_job_titles' AS field_name, CAST(a."all_job_titles" AS VARCHAR) AS current_value, CAST(b."all_job_titles" AS VARCHAR) AS incoming_value FROM pairs
  UNION ALL
  SELECT chief_id, 'industries' AS field_name, CAST(a."industries" AS VARCHAR) AS current_value, CAST(b."industries" AS VARCHAR) AS incoming_value FROM pairs
  UNION ALL
  SELECT chief_id, 'headline_html' AS field_name, CAST(a."headline_html" AS VARCHAR) AS current_value, CAST(b."headline_html" AS VARCHAR) AS incoming_value FROM pairs
  UNION ALL
  SELECT chief_id, 'BP_verification_notes' AS field_name, CAST(a."BP_verification_notes" AS VARCHAR) AS current_value, CAST(b."BP_verification_notes" AS VARCHAR) AS incoming_value FROM pairs
)
SELECT DISTINCT chief_id, field_name, current_value, 'primary' AS current_source, incoming_value, 'secondary' AS incoming_source
FROM fields WHERE incoming_value IS NOT NULL AND incoming_value IS DISTINCT FROM current_value
