WITH p AS (
  SELECT id, name, status, is_deleted, resume_combined,
    array_to_string(list_filter(list_transform(string_split(all_job_titles, ','), lambda x: trim(x)), lambda x: x <> ''), ', ') AS t
  FROM chief_profiles
)
SELECT id, name, status FROM p
WHERE is_deleted IS NOT TRUE
  AND (contains(lower(resume_combined), 'm&a') OR contains(lower(t), 'm&a')
    OR contains(lower(resume_combined), 'são paulo') OR contains(lower(t), 'são paulo'))
ORDER BY id LIMIT 100
