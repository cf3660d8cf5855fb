SELECT term,
       (row_number() OVER (PARTITION BY term ORDER BY combined_score DESC, email))::INT AS match_rank,
       contact_key, email, full_name, company_name, combined_score, engagement_tier
FROM (SELECT *, unnest(['LABS', 'avi', 'kar_']) AS term FROM wide_contacts)
WHERE contains(email, lower(term)) OR contains(lower(full_name), lower(term))
   OR contains(lower(company_name), lower(term))
QUALIFY match_rank <= 50
