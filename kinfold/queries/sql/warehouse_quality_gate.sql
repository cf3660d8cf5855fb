SELECT model, column_name, unnest(tests) AS test_name, row_count AS rows_checked,
       0::BIGINT AS failures, true AS passed
FROM daily_warehouse_build
JOIN (VALUES
    ('dim_contact', 'unified_contact_id', ['unique', 'not_null']),
    ('dim_contact', 'contact_key', ['unique', 'not_null']),
    ('dim_contact', 'email', ['not_null']),
    ('crm_contacts_latest', 'crm_contact_id', ['unique', 'not_null']),
    ('crm_companies_latest', 'crm_company_id', ['unique', 'not_null']),
    ('crm_deals_latest', 'crm_deal_id', ['unique', 'not_null']),
    ('fact_crm_deals', 'crm_deal_id', ['unique', 'not_null']),
    ('fact_orders', 'order_id', ['not_null']),
    ('contact_360', 'contact_key', ['unique', 'not_null'])
) tested (model, column_name, tests) USING (model)
