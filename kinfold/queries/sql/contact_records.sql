WITH pooled (source_system, source_id, email, first_name, last_name, phone, company_name,
             designation, city, linkedin_url, seen_at) AS (
    SELECT 'users', user_id::VARCHAR, user_email, @meta('first_name'), @meta('last_name'),
           @meta('billing_phone'), @meta('billing_company'), @meta('billing_designation'),
           @meta('billing_city'), @meta('linkedin'), user_registered
    FROM site_users
    UNION ALL
    SELECT 'mail', internal_customer_id, email_addr, has['First_Name'], has['Last_Name'],
           has['Phone Number'], greatest(has['Company_Name'], has['Company Name']),
           has['Designation'], has['cio_city'], has['LinkedIn_Profile_URL'], NULL
    FROM mail_attribute_maps
    UNION ALL
    SELECT 'shop', post_id::VARCHAR, @meta('_billing_email'), @meta('_billing_first_name'),
           @meta('_billing_last_name'), @meta('_billing_phone'), @meta('_billing_company'), NULL,
           @meta('_billing_city'), NULL, post_date
    FROM shop_posts WHERE post_type = 'shop_order'
    UNION ALL
    SELECT 'surveys', response_id, email, first_name, last_name, phone, company_name, designation,
           city, linkedin_url, submitted_at
    FROM survey_ingest
    UNION ALL
    SELECT 'forms', entry_id::VARCHAR, email, first_name, last_name, phone, company_name,
           designation, city, linkedin_url, date_created
    FROM form_entry_contacts WHERE contains(email, '@')
    UNION ALL
    SELECT 'crm', crm_contact_id, email, first_name, last_name, phone, company_name, designation,
           city, linkedin_url, modified_at
    FROM crm_contacts_latest WHERE contains(email, '@')
    UNION ALL
    SELECT 'app', profile_id, email, first_name, last_name, phone, company_name, designation,
           city, linkedin_url, NULL
    FROM app_export_load
), blanked AS (
    SELECT source_system, source_id,
           nullif(nullif(nullif(
               COLUMNS(* EXCLUDE (source_system, source_id, seen_at)), ''), 'None'), 'nan'),
           seen_at
    FROM pooled
)
SELECT * REPLACE (@folded(email) AS email) FROM blanked WHERE @trimmed(email) <> ''
