WITH staff AS (
    SELECT company_uuid, count(*) AS people, count(*) FILTER (is_plus_member) AS members,
           count(*) FILTER (seniority IN ('Founder', 'C-Suite', 'VP/Director')) AS deciders,
           list_distinct(list(engagement_tier)) AS tiers
    FROM company_resolution JOIN dim_contact USING (contact_key)
    JOIN engagement_scores USING (contact_key) JOIN contact_lifecycle USING (contact_key)
    GROUP BY company_uuid
), won AS (
    SELECT primary_company_key AS company_key,
           count(*) FILTER (contains(lower(deal_name), 'sponsor')) AS sponsorships
    FROM fact_crm_deals WHERE is_closed_won GROUP BY ALL
), listed AS (
    SELECT company_uuid, count(*) AS listings, min(priority_tier) AS priority_tier
    FROM listed_companies GROUP BY company_uuid
)
SELECT company_uuid, coalesce(people, 0) AS contacts_count,
       coalesce(members, 0) > 0 AS has_plus_member,
       coalesce(deciders, 0) > 0 AS decision_maker_captured,
       coalesce(sponsorships, 0) > 0 AS is_sponsor, listings IS NOT NULL AS is_target_account,
       priority_tier,
       CASE WHEN sponsorships IS NOT NULL OR has_plus_member THEN 'customer'
            WHEN list_has_any(tiers, ['hot', 'engaged']) THEN 'engaged'
            WHEN tiers = ['dormant'] THEN 'dormant' ELSE 'prospect' END AS account_status
FROM dim_company
LEFT JOIN staff USING (company_uuid) LEFT JOIN won USING (company_key)
LEFT JOIN listed USING (company_uuid)
