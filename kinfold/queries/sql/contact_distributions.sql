SELECT chart, label, count(*) AS contacts
FROM (
    SELECT unnest(['source_count', 'email_reachability', 'newsletters_subscribed', 'city', 'score'])
               AS chart,
           unnest([
               source_count::VARCHAR, email_reachability, newsletters_subscribed::VARCHAR, city,
               CASE WHEN combined_score >= 100 THEN '100+ Super'
                    WHEN combined_score >= 50 THEN '50-99 High'
                    WHEN combined_score >= 10 THEN '10-49 Medium'
                    WHEN combined_score > 0 THEN '1-9 Low' ELSE '0 Inactive' END]) AS label
    FROM wide_contacts
    UNION ALL
    SELECT 'sector', unnest(string_split(company_sectors, ', ')) FROM wide_contacts)
WHERE label IS NOT NULL
GROUP BY chart, label
QUALIFY row_number() OVER (PARTITION BY chart ORDER BY contacts DESC, label) <= 15
     OR chart NOT IN ('city', 'sector')
