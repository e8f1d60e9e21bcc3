SELECT *, CAST(NULL AS VARCHAR) AS attractiveness_classification, CAST(NULL AS VARCHAR) AS enrichment_meta,
  CAST(NULL AS INTEGER) AS years_experience
FROM chief_profiles
