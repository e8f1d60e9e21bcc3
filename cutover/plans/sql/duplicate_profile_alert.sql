WITH RECURSIVE people AS (
  SELECT DISTINCT id, name,
    strip_accents(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS email,
    regexp_replace(regexp_replace(phone, '^\+?55', ''), '[^0-9]', '', 'g') AS phone
  FROM chief_profiles WHERE is_deleted IS DISTINCT FROM true AND id IS NOT NULL
), contacts AS (
  SELECT id, name, 'email:' || email AS contact FROM people WHERE email <> ''
  UNION ALL
  SELECT id, name, 'phone:' || phone FROM people WHERE length(phone) IN (10, 11)
), words AS (
  SELECT name, unnest(regexp_split_to_array(strip_accents(lower(name)), '[^\pL\p{Nd}]+')) AS w
  FROM (SELECT DISTINCT name FROM people)
), grams AS (
  SELECT name, list(DISTINCT substr('  ' || w || ' ', i, 3)) AS g
  FROM words, range(1, length('  ' || w || ' ') - 1) t(i)
  WHERE w <> '' GROUP BY name
), links AS (
  SELECT DISTINCT a.id AS a, b.id AS b
  FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.id <> b.id
  JOIN grams ga ON ga.name = a.name JOIN grams gb ON gb.name = b.name
  WHERE len(list_intersect(ga.g, gb.g)) * 5 >= (len(ga.g) + len(gb.g) - len(list_intersect(ga.g, gb.g))) * 3
), reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), groups AS (SELECT a AS profile_id, least(a, min(b)) AS group_id FROM reached GROUP BY a)
SELECT profile_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM groups
