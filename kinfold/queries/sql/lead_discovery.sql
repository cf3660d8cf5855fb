SELECT search_name,
       (row_number() OVER (PARTITION BY search_name ORDER BY combined_score DESC, email))::INT
           AS lead_rank,
       count(*) OVER (PARTITION BY search_name) AS total_matches,
       email, first_name, last_name, company_name, designation, city, phone, combined_score,
       total_orders, total_revenue
FROM (
    SELECT 'everyone' AS search_name, * FROM wide_contacts
    UNION ALL
    SELECT 'local_tech', * FROM wide_contacts
    WHERE combined_score >= 10 AND source_count >= 2 AND company_sectors ILIKE '%tech%'
      AND city ILIKE '%bengaluru%' AND email_reachability = 'reachable'
    UNION ALL
    SELECT 'unicorn_buyers', * FROM wide_contacts WHERE total_orders > 0 AND company_is_unicorn
    UNION ALL
    SELECT 'alumni', * FROM wide_contacts WHERE is_premier_alumni)
QUALIFY lead_rank <= 1000
