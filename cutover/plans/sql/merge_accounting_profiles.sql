WITH keys AS (
  SELECT DISTINCT id, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS k
  FROM profile_sources
)
SELECT COUNT(*) AS source_keys,
       COUNT(*) FILTER (WHERE k IN (SELECT id FROM chief_profiles)) AS matched,
       COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT id FROM chief_profiles)) AS discarded
FROM keys
