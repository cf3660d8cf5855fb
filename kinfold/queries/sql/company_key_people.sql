WITH roles AS (
    SELECT j.company_uuid, person_uuid,
           CASE WHEN j.job_title ILIKE '%founder%' THEN 'founder'
                WHEN regexp_matches(lower(j.job_title), '\bc([eftompx]|hr)o\b|chief') THEN 'cxo'
                WHEN regexp_matches(lower(j.job_title), '\bboard\b') THEN 'board_member'
                WHEN j.job_title ILIKE '%advisor%' THEN 'advisor' END AS person_type,
           name AS person_name, j.job_title, j.start_date,
           coalesce(j.primary_organisation = '1', false) AS is_current
    FROM people_profiles, unnest(jobs) t(j)
    WHERE NOT regexp_matches(lower(j.job_title), '\boffice\b')
)
SELECT *, (SELECT min(contact_key) FROM contact_person_enrichment e
           WHERE e.person_uuid = roles.person_uuid) AS contact_key
FROM roles
WHERE person_type IS NOT NULL AND company_uuid IN (SELECT company_uuid FROM dim_company)
QUALIFY row_number() OVER (PARTITION BY company_uuid, person_uuid, person_type
                           ORDER BY is_current DESC, start_date DESC NULLS LAST, job_title) = 1
