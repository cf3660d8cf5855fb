SELECT internal_customer_id, coalesce(d.campaign_name, newsletter_id::VARCHAR) AS campaign_name,
       delivery_type AS channel, @utc_day(m.created_at) AS activity_date,
       @has_metric('sent') AS sent, @has_metric('delivered') AS delivered,
       @has_metric('opened') AS opened, @has_metric('clicked') AS clicked,
       @has_metric('bounced') AS bounced, @has_metric('unsubscribed') AS unsubscribed,
       @has_metric('dropped') AS dropped
FROM mail_metrics m JOIN mail_deliveries d USING (delivery_id)
WHERE internal_customer_id IS NOT NULL GROUP BY ALL
