WITH p AS (
  SELECT id, name, status, is_deleted,
    list_filter(list_transform(string_split(all_job_titles, ','), lambda x: trim(x)), lambda x: x <> '') AS t,
    list_filter(list_transform(string_split(industries, ','), lambda x: trim(x)), lambda x: x <> '') AS i
  FROM chief_profiles
)
SELECT id, name, status, t AS all_job_titles, i AS industries FROM p
WHERE status IN ('active', 'ativo', 'Active', 'ACTIVE') AND is_deleted IS NOT TRUE
  AND (contains(lower(array_to_string(t, ', ')), 'tesouraria') OR contains(lower(array_to_string(i, ', ')), 'tesouraria')
    OR contains(lower(array_to_string(t, ', ')), 'fintech') OR contains(lower(array_to_string(i, ', ')), 'fintech'))
ORDER BY id LIMIT 100
