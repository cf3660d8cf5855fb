WITH staff AS (
    SELECT lower(company_name) AS employer, count(*) AS people, sum(attempted_orders) AS bought,
           sum(total_revenue) AS paid
    FROM dim_contact LEFT JOIN contact_order_rollup USING (contact_key) GROUP BY employer
)
SELECT c.*, coalesce(people, 0) AS contacts_in_warehouse,
       coalesce(bought, 0)::BIGINT AS orders_from_company,
       coalesce(paid, 0)::DECIMAL(28, 2) AS revenue_from_company,
       crm_company_id, lifecycle_stage AS crm_lifecycle_stage
FROM described_companies c
LEFT JOIN staff ON employer = lower(c.company_name)
LEFT JOIN crm_companies_latest ON name_lower = lower(c.company_name)
QUALIFY row_number() OVER (
    PARTITION BY company_key ORDER BY modified_at DESC NULLS LAST, crm_company_id) = 1
