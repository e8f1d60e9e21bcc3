-- Keys into chief_profiles, companies, fin_people or fin_contracts from tables other than these four.
SELECT 'page_views' AS child_table, 'chief_id' AS child_column, 'chief_profiles' AS parent_table, COUNT(chief_id) AS child_rows FROM page_views
UNION ALL
SELECT 'page_views', 'startup_id', 'companies', COUNT(startup_id) FROM page_views
UNION ALL
SELECT 'job_ads', 'company_id', 'companies', COUNT(company_id) FROM job_ads
UNION ALL
SELECT 'fin_invoices', 'contrato_uuid', 'fin_contracts', COUNT(contrato_uuid) FROM fin_invoices
