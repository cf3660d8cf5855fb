SELECT * FROM (VALUES
    ('identity_resolution', 'silver', (SELECT count(*) FROM identity_resolution)),
    ('unified_contacts', 'silver', (SELECT count(*) FROM unified_contacts)),
    ('form_field_map', 'silver', (SELECT count(*) FROM form_field_map)),
    ('crm_contacts_latest', 'silver', (SELECT count(*) FROM crm_contacts_latest)),
    ('crm_companies_latest', 'silver', (SELECT count(*) FROM crm_companies_latest)),
    ('crm_deals_latest', 'silver', (SELECT count(*) FROM crm_deals_latest)),
    ('event_participation', 'silver', (SELECT count(*) FROM event_participation)),
    ('dim_contact', 'gold', (SELECT count(*) FROM dim_contact)),
    ('dim_company', 'gold', (SELECT count(*) FROM dim_company)),
    ('dim_date', 'gold', (SELECT count(*) FROM calendar_days)),
    ('fact_orders', 'gold', (SELECT count(*) FROM fact_orders)),
    ('fact_form_submissions', 'gold', (SELECT count(*) FROM fact_form_submissions)),
    ('fact_event_attendance', 'gold', (SELECT count(*) FROM fact_event_attendance)),
    ('fact_marketing_touchpoints', 'gold', (SELECT count(*) FROM fact_marketing_touchpoints)),
    ('fact_crm_deals', 'gold', (SELECT count(*) FROM fact_crm_deals)),
    ('contact_360', 'gold', (SELECT count(*) FROM dim_contact)),
    ('company_360', 'gold', (SELECT count(*) FROM company_360))
) built (model, layer, row_count)
