SELECT delivery_id, internal_customer_id, @day_key(d.created_at) AS activity_date_key,
       coalesce(d.campaign_name, newsletter_id::VARCHAR) AS campaign_name, delivery_type AS channel,
       @has_metric('sent') AS sent, @has_metric('delivered') AS delivered,
       @has_metric('opened') AS opened, @has_metric('clicked') AS clicked,
       @has_metric('bounced') AS bounced, @has_metric('unsubscribed') AS unsubscribed,
       @has_metric('dropped') AS dropped
FROM mail_deliveries d LEFT JOIN mail_metrics USING (delivery_id) GROUP BY ALL
