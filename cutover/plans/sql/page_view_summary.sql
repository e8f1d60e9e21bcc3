SELECT CAST(created_at AS DATE) AS period, COUNT(*) AS total_views,
  COUNT(*) FILTER (path LIKE '/executivos/%') AS chief_profile_views,
  COUNT(DISTINCT startup_id) AS unique_startup_visitors,
  COUNT(*) FILTER (device = 'desktop') AS views_desktop, COUNT(*) FILTER (device = 'mobile') AS views_mobile,
  COUNT(*) FILTER (device = 'tablet') AS views_tablet,
  COUNT(*) FILTER (browser = 'chrome') AS browser_chrome, COUNT(*) FILTER (browser = 'safari') AS browser_safari,
  COUNT(*) FILTER (browser = 'firefox') AS browser_firefox, COUNT(*) FILTER (browser = 'edge') AS browser_edge,
  COUNT(*) FILTER (browser = 'other') AS browser_other
FROM (
  SELECT *, CASE WHEN user_agent LIKE '%iPad%' OR user_agent LIKE '%Tablet%' THEN 'tablet'
                 WHEN user_agent LIKE '%Mobile%' THEN 'mobile' ELSE 'desktop' END AS device,
    CASE WHEN user_agent LIKE '%Edg%' THEN 'edge' WHEN user_agent LIKE '%Firefox%' THEN 'firefox'
         WHEN user_agent LIKE '%Chrome%' THEN 'chrome' WHEN user_agent LIKE '%Safari%' THEN 'safari' ELSE 'other' END AS browser
  FROM page_views
)
GROUP BY 1
