SELECT newsletter_id, internal_customer_id, max(contact_key) AS contact_key,
       count(DISTINCT delivery_id) AS deliveries, min(d.created_at) AS first_sent_at,
       count(DISTINCT event_id) FILTER (metric = 'opened') AS opens,
       count(DISTINCT event_id) FILTER (metric = 'clicked') AS clicks,
       count(DISTINCT link_url) FILTER (metric = 'clicked') AS links_clicked,
       min(m.created_at) FILTER (metric = 'opened') AS first_open_at,
       max(m.created_at) FILTER (metric = 'opened') AS last_open_at,
       max(m.created_at) FILTER (metric = 'clicked') AS last_click_at,
       @has_metric('delivered') AS delivered, @has_metric('bounced') AS bounced,
       @has_metric('unsubscribed') AS unsubscribed, @has_metric('spammed') AS spammed
FROM mail_deliveries d
JOIN fact_marketing_touchpoints USING (delivery_id) LEFT JOIN mail_metrics m USING (delivery_id)
WHERE newsletter_id IS NOT NULL AND internal_customer_id IS NOT NULL
GROUP BY newsletter_id, internal_customer_id
