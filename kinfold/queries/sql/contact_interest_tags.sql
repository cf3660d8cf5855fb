WITH topics (tag, pattern, applies_to) AS (VALUES
    ('retail', 'd2c|ecommerce', 'form|sector'), ('ai', '\bai\b|machine learning', 'form|sector'),
    ('fintech', 'fintech', 'form|sector'), ('enterprise_tech', 'saas|enterprise tech', 'form|sector'),
    ('health_tech', 'health.?tech', 'form|sector'), ('edtech', 'ed.?tech', 'form|sector'),
    ('clean_tech', 'cleantech|electric vehicle', 'form|sector'), ('clean_tech', 'ev', 'sector'),
    ('agritech', 'agri.?tech', 'form|sector'), ('logistics', 'logistics|mobility', 'form|sector'),
    ('travel_tech', 'travel.?tech|tourism', 'form|sector'),
    ('real_estate_tech', 'real.?estate|proptech', 'form|sector'),
    ('web3', 'web3|blockchain|crypto', 'form|sector'), ('media', 'gaming|media', 'form|sector'),
    ('startup_ecosystem', 'funding|unicorn|investor|angel', 'form'),
    ('retail', 'retail summit|launchpad', 'event'), ('ai', 'robotics summit|ai workshop', 'event'),
    ('fintech', 'fintech summit', 'event'),
    ('startup_ecosystem', 'launchpad|startup programs', 'event')
), texts (contact_key, kind, said) AS (
    SELECT contact_key, 'form', form_name FROM fact_form_submissions
    UNION SELECT contact_key, 'event', franchise FROM event_participation
    UNION
    SELECT contact_key, 'sector', coalesce(company_sub_sectors, company_sectors)
    FROM contact_company_enrichment
), tagged AS (
    SELECT contact_key, tag FROM texts JOIN (
        SELECT * FROM (SELECT DISTINCT kind, said FROM texts)
        JOIN topics ON contains(applies_to, kind) AND regexp_matches(lower(said), pattern)
    ) USING (kind, said)
    UNION
    SELECT contact_key, 'retail' FROM contact_subscriptions WHERE outlook_newsletter = 'subscribed'
    UNION
    SELECT contact_key, 'startup_ecosystem' FROM contact_subscriptions
    WHERE 'subscribed' IN (deals_newsletter, markets_newsletter)
)
SELECT contact_key, list_sort(list_distinct(list(tag))) AS interests
FROM dim_contact LEFT JOIN tagged USING (contact_key) GROUP BY contact_key
