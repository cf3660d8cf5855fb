SELECT *,
       CASE WHEN form_name ILIKE '%test%' THEN 'Test'
            WHEN regexp_matches(form_name, '(?i)newsletter|optin|manage subscription')
                THEN 'Newsletter'
            WHEN form_name ILIKE '%launchpad%' THEN 'Launchpad'
            WHEN form_name ILIKE '%ai workshop%' THEN 'AI Workshop'
            WHEN regexp_matches(form_name, '(?i)summit|retreat') THEN 'Summit'
            WHEN regexp_matches(form_name, '(?i)report|download|state of|unicorn')
                THEN 'Report Download'
            WHEN form_name ILIKE '%webinar%' THEN 'Webinar'
            WHEN regexp_matches(form_name, '(?i)giveaway|ebook') THEN 'Giveaway'
            WHEN form_name ILIKE '%startup spotlight%' THEN 'Startup Program'
            WHEN regexp_matches(form_name, '(?i)get in touch|contact form') THEN 'Contact'
            WHEN form_name ILIKE '%survey%' THEN 'Survey' ELSE 'Other' END AS form_category
FROM (
    SELECT 'forms' AS source_system, entry_id::VARCHAR AS submission_id, email,
           @day_key(date_created) AS submit_date_key, e.form_id::VARCHAR AS form_id,
           coalesce(title, e.form_id::VARCHAR) AS form_name
    FROM form_entry_contacts e LEFT JOIN form_defs USING (form_id)
    WHERE e.form_id IN (SELECT form_id FROM form_field_detection WHERE kind = 'email')
    UNION ALL
    SELECT 'surveys', response_id, @folded(email), @day_key(submitted_at), form_id, form_name
    FROM survey_ingest)
WHERE form_category <> 'Test'
