WITH compared AS (
    SELECT crm_contact_id, email, unified_contact_id, engagement_tier,
           unnest(['first', 'last', 'company', 'title', 'city', 'phone']) AS field,
           unnest([s.first_name, s.last_name, s.company_name, s.designation, s.city, s.phone])
               AS theirs,
           unnest([w.first_name, w.last_name, w.company_name, w.designation, w.city, w.phone]) AS ours
    FROM crm_contacts_latest s
    JOIN dim_contact w USING (email)
    JOIN engagement_scores USING (contact_key)
), decided AS (
    SELECT *, IF(ours IS NOT NULL AND (
                     coalesce(@trimmed(theirs), '') = ''
                     OR IF(field = 'phone', @phone(theirs) = ours, @folded(theirs) = @folded(ours))),
                 ours, theirs) AS kept
    FROM compared
)
SELECT crm_contact_id, email, unified_contact_id, engagement_tier,
       max(kept) FILTER (field = 'first') AS first_name,
       max(kept) FILTER (field = 'last') AS last_name,
       max(kept) FILTER (field = 'company') AS company_name,
       max(kept) FILTER (field = 'title') AS designation,
       max(kept) FILTER (field = 'city') AS city,
       max(kept) FILTER (field = 'phone') AS phone,
       (count(*) FILTER (kept IS DISTINCT FROM theirs))::INT AS fields_changed
FROM decided GROUP BY ALL
