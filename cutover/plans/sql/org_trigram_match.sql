WITH l AS (SELECT DISTINCT org_name AS name FROM crm_deals WHERE org_name IS NOT NULL AND org_name <> ''),
r AS (SELECT DISTINCT nome AS name FROM fin_people WHERE nome IS NOT NULL AND nome <> ''),
words AS (
  SELECT 'L' AS side, name, unnest(regexp_split_to_array(strip_accents(lower(name)), '[^\pL\p{Nd}]+')) AS w FROM l
  UNION ALL
  SELECT 'R', name, unnest(regexp_split_to_array(strip_accents(lower(name)), '[^\pL\p{Nd}]+')) FROM r
), grams AS (
  SELECT DISTINCT side, name, substr('  ' || w || ' ', i, 3) AS g
  FROM words, range(1, length('  ' || w || ' ') - 1) t(i)
  WHERE w <> ''
), sizes AS (SELECT side, name, COUNT(*) AS n FROM grams GROUP BY 1, 2),
shared AS (
  SELECT a.name AS left_name, b.name AS right_name, COUNT(*) AS s
  FROM grams a JOIN grams b ON a.g = b.g AND a.side = 'L' AND b.side = 'R'
  GROUP BY 1, 2
)
SELECT left_name, right_name, CAST(s AS DOUBLE) / (la.n + rb.n - s) AS similarity
FROM shared JOIN sizes la ON la.side = 'L' AND la.name = left_name JOIN sizes rb ON rb.side = 'R' AND rb.name = right_name
WHERE s * 5 >= (la.n + rb.n - s) * 3
