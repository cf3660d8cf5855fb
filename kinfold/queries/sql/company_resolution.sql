WITH masters AS (
    SELECT company_uuid, last_modified_date, @folded(name) AS folded_name, @stem(name) AS stem,
           split_part(regexp_replace(regexp_replace(@folded(website), '^https?://', ''),
                                     '^www\.', ''), '/', 1) AS host
    FROM company_master
), found AS (
    SELECT contact_key, 1 AS test, company_uuid, last_modified_date
    FROM dim_contact JOIN masters ON nullif(folded_name, '') = @folded(company_name)
    UNION ALL
    SELECT contact_key, 2, company_uuid, last_modified_date
    FROM dim_contact JOIN masters ON nullif(stem, '') = @stem(company_name)
    UNION ALL
    SELECT contact_key, 3, company_uuid, last_modified_date
    FROM dim_contact JOIN masters ON nullif(host, '') = split_part(email, '@', 2)
    UNION ALL
    SELECT contact_key, 4, NULL, NULL FROM dim_contact
)
SELECT contact_key, company_uuid, ['name', 'stem', 'domain', 'none'][test] AS matched_by
FROM found
QUALIFY row_number() OVER (
    PARTITION BY contact_key ORDER BY test, last_modified_date DESC NULLS LAST, company_uuid) = 1
