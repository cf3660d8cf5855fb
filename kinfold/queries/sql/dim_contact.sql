WITH accounts AS (
    SELECT email, billing_seniority, state, country
    FROM account_fields JOIN normalize_locations USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY email ORDER BY user_registered DESC NULLS LAST, user_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY unified_contact_id) AS contact_key, unified_contact_id,
       primary_email AS email, @clean_name(u.first_name) AS first_name,
       @clean_name(u.last_name) AS last_name,
       IF(@fake_phone(primary_phone), NULL, primary_phone) AS phone,
       @clean_company(u.company_name) AS company_name, @designation(u.designation) AS designation,
       coalesce(@seniority(billing_seniority), @seniority(u.designation)) AS seniority,
       @city(u.city) AS city, state, country, @slug(linkedin_url) AS linkedin_slug, source_count,
       found_in_systems
FROM unified_contacts u LEFT JOIN accounts ON accounts.email = primary_email
WHERE @valid_email(primary_email)
  AND NOT regexp_matches(primary_email, 'test|example|sample|mailinator')
  AND coalesce(u.first_name, '') NOT LIKE '%test%'
