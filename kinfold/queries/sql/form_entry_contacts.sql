SELECT e.entry_id, e.form_id, e.date_created,
       max(@folded(meta_value)) FILTER (d.kind = 'email') AS email,
       max(meta_value) FILTER (canonical_field = 'first_name') AS first_name,
       max(meta_value) FILTER (canonical_field = 'last_name') AS last_name,
       max(meta_value) FILTER (canonical_field = 'phone') AS phone,
       max(meta_value) FILTER (canonical_field = 'company_name') AS company_name,
       max(meta_value) FILTER (canonical_field = 'designation') AS designation,
       max(meta_value) FILTER (canonical_field = 'seniority') AS seniority,
       max(meta_value) FILTER (canonical_field = 'industry') AS industry,
       max(meta_value) FILTER (canonical_field = 'city') AS city,
       max(meta_value) FILTER (canonical_field = 'linkedin_url') AS linkedin_url
FROM form_entries e
JOIN form_entry_meta m ON m.entry_id = e.entry_id AND m.form_id = e.form_id
LEFT JOIN form_field_detection d ON d.form_id = m.form_id AND d.meta_key = m.meta_key
LEFT JOIN form_field_map f ON f.form_id = m.form_id AND f.field_id = m.meta_key
WHERE e.status = 'active'
GROUP BY e.entry_id, e.form_id, e.date_created
