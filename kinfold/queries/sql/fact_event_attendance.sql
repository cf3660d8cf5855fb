SELECT source_system, submission_id AS registration_id, contact_key, submit_date_key AS reg_date_key,
       form_name AS event_name, event_category, 'registered' AS registration_status, is_paid_event,
       event_type
FROM fact_form_submissions
JOIN (VALUES
    ('Summit', 1, 'event'), ('AI Workshop', 1, 'event'), ('Webinar', 0, 'event'),
    ('Launchpad', 0, 'program'), ('Startup Program', 0, 'program')
) kinds (event_category, is_paid_event, event_type) ON event_category = form_category
