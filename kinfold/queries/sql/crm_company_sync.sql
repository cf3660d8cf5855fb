WITH audience AS (
    SELECT company_uuid, count(*) AS people
    FROM sales_audience JOIN dim_contact USING (email) JOIN company_resolution USING (contact_key)
    GROUP BY company_uuid
), ours AS (
    SELECT c.* EXCLUDE (domain), last_modified_date, lead_investor,
           coalesce(people, 0) AS audience_contacts,
           nullif(split_part(regexp_replace(@folded(website), '^(https?://)?(www\.)?', ''), '/', 1),
                  '') AS host
    FROM described_companies c JOIN company_master USING (company_uuid)
    JOIN company_funding_profile USING (company_uuid) LEFT JOIN audience USING (company_uuid)
), wanted AS (
    SELECT company_uuid, crm_company_id
    FROM crm_companies_latest JOIN ours ON lower(ours.company_name) = name_lower
    QUALIFY row_number() OVER (
        PARTITION BY crm_company_id ORDER BY last_modified_date DESC NULLS LAST, company_key) = 1
    UNION ALL
    SELECT company_uuid, NULL FROM ours
    WHERE audience_contacts > 0 AND company_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM crm_companies_latest
        WHERE name_lower = lower(ours.company_name) OR domain = host)
)
SELECT company_uuid, crm_company_id, IF(crm_company_id IS NULL, 'create', 'update') AS sync_action,
       coalesce(t.company_name, o.company_name) AS company_name,
       coalesce(host, t.domain) AS domain, coalesce(sectors, t.industry) AS industry,
       coalesce(o.employee_count, t.employee_count) AS employee_count,
       coalesce(total_revenue::DECIMAL(28, 2), t.annual_revenue) AS annual_revenue,
       city, country, last_funding_stage, last_funding_date, total_funding_usd, lead_investor, tags,
       audience_contacts,
       IF(crm_company_id IS NULL, NULL, list_count([
           nullif(host, t.domain), nullif(sectors, t.industry),
           nullif(o.employee_count, t.employee_count)::VARCHAR,
           nullif(total_revenue, t.annual_revenue)::VARCHAR]))::INT AS fields_changed
FROM wanted JOIN ours o USING (company_uuid)
LEFT JOIN crm_companies_latest t USING (crm_company_id)
