WITH k AS (SELECT DISTINCT id FROM profile_sources)
SELECT id,
  CASE WHEN NOT regexp_full_match(id, '[0-9]+') THEN 'not_digits'
       WHEN TRY_CAST(id AS BIGINT) IS NULL THEN 'beyond_64_bits'
       ELSE 'no_profile' END AS reason
FROM k
WHERE NOT regexp_full_match(id, '[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL
   OR TRY_CAST(id AS BIGINT) NOT IN (SELECT id FROM chief_profiles)
