SELECT d.* EXCLUDE (modified_at), d.contact_ids[1] AS primary_crm_contact_id,
       contact_key AS primary_contact_key, d.company_ids[1] AS primary_crm_company_id,
       company_key AS primary_company_key
FROM crm_deals_latest d
LEFT JOIN crm_contacts_latest ON crm_contact_id = d.contact_ids[1]
LEFT JOIN dim_contact USING (email)
LEFT JOIN crm_companies_latest ON crm_company_id = d.company_ids[1]
LEFT JOIN dim_company ON lower(dim_company.company_name) = name_lower
LEFT JOIN company_master USING (company_uuid)
QUALIFY row_number() OVER (
    PARTITION BY crm_deal_id ORDER BY last_modified_date DESC NULLS LAST, company_key) = 1
