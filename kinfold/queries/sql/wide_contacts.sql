WITH leads AS (
    SELECT DISTINCT ON (email) email, lead_score, lifecycle_stage AS crm_lifecycle_stage,
           modified_at AS crm_modified_at
    FROM crm_contacts_latest ORDER BY modified_at DESC NULLS LAST, crm_contact_id
), spending AS (
    SELECT contact_key, coalesce(total_orders, 0) AS total_orders,
           coalesce(total_revenue, 0) AS total_revenue
    FROM dim_contact LEFT JOIN contact_order_rollup USING (contact_key)
)
SELECT * EXCLUDE (best_designation, portfolio_companies) REPLACE (
           best_designation AS designation, coalesce(seniority, @seniority(job_title)) AS seniority),
       concat(first_name, ' ', last_name) AS full_name
FROM dim_contact
JOIN spending USING (contact_key)
JOIN contact_subscriptions USING (contact_key)
JOIN contact_activity_rollup USING (contact_key)
JOIN engagement_scores USING (contact_key)
JOIN contact_company_enrichment USING (contact_key)
JOIN contact_person_enrichment USING (contact_key)
LEFT JOIN leads USING (email)
