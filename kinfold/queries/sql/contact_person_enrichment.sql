WITH current_jobs AS (
    SELECT DISTINCT ON (person_uuid) person_uuid, j.name AS current_company, j.job_title
    FROM (SELECT *, unnest(jobs) AS j, generate_subscripts(jobs, 1) AS n FROM people_profiles)
    ORDER BY j.primary_organisation IS DISTINCT FROM '1', j.start_date DESC NULLS LAST, n
), studies AS (
    SELECT person_uuid, first(e ORDER BY e.start_date DESC NULLS LAST, n) AS latest,
           bool_or(regexp_matches(
               e.education_details, '(?i)institute of (technology|management)|school of business'
           )) AS premier
    FROM (
        SELECT *, unnest(education) AS e, generate_subscripts(education, 1) AS n
        FROM people_profiles)
    GROUP BY person_uuid
), backing AS (
    SELECT i.investor_uuid, count(DISTINCT funding_uuid) AS investments_made,
           @listed(company_name) AS portfolio_companies
    FROM company_fundings, unnest(investors) t(i) WHERE funding_uuid IS NOT NULL GROUP BY ALL
)
SELECT contact_key, person_uuid, current_company, job_title,
       latest.education_details AS education_institution, latest.degree_details AS education_degree,
       premier IS TRUE AS is_premier_alumni, investments_made IS NOT NULL AS is_investor,
       investments_made, portfolio_companies,
       IF(designation IS NULL OR lower(designation) = regexp_extract(email, '@([^.]*)', 1),
          job_title, designation) AS best_designation
FROM dim_contact
LEFT JOIN people_profiles ON @slug(linkedin) = linkedin_slug AND length(@slug(linkedin)) > 2
LEFT JOIN current_jobs USING (person_uuid)
LEFT JOIN studies USING (person_uuid)
LEFT JOIN backing ON investor_uuid = 'P-' || person_uuid
QUALIFY row_number() OVER (
    PARTITION BY contact_key ORDER BY last_modified_date DESC NULLS LAST, person_uuid) = 1
