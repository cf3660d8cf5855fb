WITH touches (contact_key, date_key, place, detail) AS (
    SELECT contact_key, @day_key(user_registered), 1, @meta('signup_source')
    FROM site_users JOIN normalize_contact_keys USING (user_id) JOIN dim_contact USING (email)
    UNION ALL SELECT contact_key, submit_date_key, 2, form_name FROM fact_form_submissions
    UNION ALL SELECT contact_key, order_date_key, 3, product_name FROM fact_orders
    UNION ALL SELECT contact_key, activity_date_key, 4, campaign_name
    FROM fact_marketing_touchpoints WHERE opened + clicked > 0
), journeys AS (
    SELECT contact_key, @key_day(min(date_key)) AS first_seen_date,
           ['account', 'form', 'order', 'mail'][first(place ORDER BY date_key, place)]
               AS first_source,
           first(detail ORDER BY date_key, place, detail NULLS LAST) AS first_source_detail,
           @key_day(max(date_key)) AS last_active_date,
           count(DISTINCT date_key) FILTER (date_key >= 20260516) AS recent_days
    FROM touches WHERE date_key <= 20260615 GROUP BY contact_key
), downloads AS (
    SELECT contact_key, submit_date_key,
           nullif(array_to_string([
               word FOR word IN regexp_extract_all(form_name, '[^\s:()]+')
               IF NOT regexp_full_match(
                   lower(word), 'download|state|of|report|study|outlook|almanac|[hq]\d|20\d\d|-')
           ], ' '), '') || ' Report' AS topic
    FROM fact_form_submissions
    WHERE form_category = 'Report Download' AND submit_date_key <= 20260615
), reading AS (
    SELECT contact_key, list(topic) AS ever, list(topic) FILTER (submit_date_key >= 20260317) AS late
    FROM downloads GROUP BY contact_key
)
SELECT contact_key, first_seen_date, first_source, first_source_detail, last_active_date,
       coalesce(recent_days >= 2, false) AS is_high_intent,
       coalesce(list_sort(list_distinct(ever)), []) AS content_topics,
       coalesce(list_sort(list_distinct(late)), []) AS content_topics_90d
FROM dim_contact LEFT JOIN journeys USING (contact_key) LEFT JOIN reading USING (contact_key)
