SELECT id, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS id_bigint
FROM (SELECT DISTINCT id FROM profile_sources)
