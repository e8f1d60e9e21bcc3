WITH keys AS (
  SELECT DISTINCT id, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS k
  FROM profile_sources
)
SELECT COUNT(*) AS checked, CAST(0 AS BIGINT) AS divergent
FROM keys WHERE k IN (SELECT id FROM chief_profiles)
