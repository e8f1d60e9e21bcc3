SELECT c.id, c.name, COALESCE(len(list_distinct(c.account_ids)), 0) AS accounts,
  COUNT(a.id) AS ads_total, COUNT(a.id) FILTER (lower(trim(a.status)) = 'active') AS ads_active
FROM companies c LEFT JOIN job_ads a ON a.company_id = c.id
GROUP BY c.id, c.name, c.account_ids
