WITH behind (source_system, source_id, industry, seniority, state, country) AS (
    SELECT 'users', user_id::VARCHAR, @meta('industry'), @meta('billing_seniority'),
           @meta('billing_state'), @meta('billing_country')
    FROM site_users
    UNION ALL SELECT 'mail', internal_customer_id, NULL, has['Seniority'], NULL, has['cio_country']
    FROM mail_attribute_maps
    UNION ALL
    SELECT 'shop', post_id::VARCHAR, NULL, NULL, @meta('_billing_state'), @meta('_billing_country')
    FROM shop_posts
    UNION ALL SELECT 'forms', entry_id::VARCHAR, industry, seniority, NULL, NULL
    FROM form_entry_contacts
    UNION ALL SELECT 'surveys', response_id, response_text, NULL, NULL, NULL
    FROM survey_answers_long WHERE question = 'Sector'
), offers (email, source, seen_at, field, raw) AS (
    SELECT email, source_system, seen_at, unnest(['industry', 'seniority', 'state', 'country']),
           unnest([industry, seniority, state, country])
    FROM contact_records JOIN behind USING (source_system, source_id)
    UNION ALL SELECT email, source_system, seen_at, 'link', linkedin_url
    FROM contact_records WHERE source_system <> 'forms'
    UNION ALL SELECT email, 'forms', NULL, 'link', linkedin_url FROM form_profile_links
), chosen AS (
    SELECT * FROM offers WHERE raw <> ''
    QUALIFY row_number() OVER (PARTITION BY email, field ORDER BY
        strpos(IF(field = 'link', 'users mail surveys crm forms app',
                  'users mail shop forms surveys'), source),
        seen_at DESC NULLS LAST, raw DESC) = 1
), cleaned AS (
    SELECT *, CASE field WHEN 'link' THEN @slug(raw) WHEN 'seniority' THEN @seniority(raw)
                         WHEN 'state' THEN @state(raw) WHEN 'country' THEN @country(raw)
                         ELSE IF(length(@trimmed(raw)) < 3, NULL, @scrubbed(raw)) END AS clean
    FROM chosen
), fields AS (
    SELECT email, map(list(field), list(clean)) AS got, map(list(field), list(source)) AS via
    FROM cleaned WHERE clean IS NOT NULL GROUP BY email
)
SELECT contact_key, got['link'] AS linkedin_slug, via['link'] AS linkedin_slug_source,
       got['industry'] AS industry, via['industry'] AS industry_source,
       coalesce(got['seniority'], d.seniority) AS seniority,
       coalesce(via['seniority'], IF(d.seniority IS NULL, NULL, 'dimension')) AS seniority_source,
       got['state'] AS state, via['state'] AS state_source,
       got['country'] AS country, via['country'] AS country_source
FROM dim_contact d LEFT JOIN fields USING (email)
