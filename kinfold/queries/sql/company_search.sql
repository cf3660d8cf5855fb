SELECT search_name,
       (row_number() OVER (PARTITION BY search_name ORDER BY total_funding_usd DESC, company_key)
       )::INT AS funding_rank,
       count(*) OVER (PARTITION BY search_name) AS total_matches,
       company_key, company_name, sectors, city, total_funding_usd, last_funding_stage,
       investor_count, employee_count, tags, contacts_in_warehouse, revenue_from_company
FROM (
    SELECT 'everything' AS search_name, * FROM company_360
    UNION ALL
    SELECT 'funded_tech', * FROM company_360
    WHERE sectors ILIKE '%tech%' AND total_funding_usd >= 1000000
    UNION ALL
    SELECT 'unicorns', * FROM company_360 WHERE is_unicorn)
QUALIFY funding_rank <= 500
