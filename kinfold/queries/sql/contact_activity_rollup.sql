SELECT contact_key, count(submission_id) AS form_submissions,
       count(DISTINCT form_name) AS unique_forms, @key_day(max(submit_date_key)) AS last_form_date,
       count(delivery_id) AS touchpoints, count(*) FILTER (opened = 1) AS emails_opened,
       count(*) FILTER (clicked = 1) AS emails_clicked,
       count(*) FILTER (bounced = 1) AS emails_bounced,
       count(*) FILTER (unsubscribed = 1) AS unsubscribes,
       @key_day(max(activity_date_key) FILTER (opened = 1)) AS last_open_date
FROM (
    SELECT contact_key FROM dim_contact
    UNION ALL BY NAME SELECT * FROM fact_form_submissions
    UNION ALL BY NAME SELECT * FROM fact_marketing_touchpoints)
WHERE contact_key IS NOT NULL GROUP BY contact_key
