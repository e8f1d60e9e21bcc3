WITH h AS (
  SELECT id, name, all_job_titles, industries, resume_combined,
    replace(replace(replace(replace(replace(replace(regexp_replace(headline_html, '<[^>]*>', ' ', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&') AS headline
  FROM chief_profiles
)
SELECT id, COALESCE(concat_ws(' ',
  NULLIF(trim(regexp_replace(name, '\s+', ' ', 'g')), ''),
  NULLIF(trim(regexp_replace(all_job_titles, '\s+', ' ', 'g')), ''),
  NULLIF(trim(regexp_replace(industries, '\s+', ' ', 'g')), ''),
  NULLIF(trim(regexp_replace(headline, '\s+', ' ', 'g')), ''),
  NULLIF(trim(regexp_replace(resume_combined, '\s+', ' ', 'g')), '')), '') AS document
FROM h
