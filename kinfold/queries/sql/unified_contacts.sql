SELECT unified_contact_id,
       first(email ORDER BY @valid_email(email) DESC, standing, email DESC) AS primary_email,
       @surviving(phone) AS primary_phone,
       @surviving(first_name) AS first_name,
       @surviving(last_name) AS last_name,
       @surviving(company_name) AS company_name,
       @surviving(designation) AS designation,
       @surviving(city) AS city,
       @surviving(linkedin_url) AS linkedin_url,
       count(*) AS source_count,
       @listed(source_system) AS found_in_systems,
       @listed(email) AS all_emails,
       coalesce(@listed(phone), '') AS all_phones
FROM (
    SELECT *, rank() OVER (
        ORDER BY list_position(
                     ['users', 'mail', 'shop', 'surveys', 'forms', 'crm', 'app'], source_system),
                 seen_at DESC NULLS LAST, source_id DESC NULLS LAST) AS standing
    FROM resolved_records)
GROUP BY unified_contact_id
