WITH chosen AS (
    SELECT email, max(source_id) AS internal_customer_id FROM contact_records
    WHERE source_system = 'mail' GROUP BY email
), mail AS (
    SELECT *, IF(json_valid(has['cio_subscription_preferences']),
                 has['cio_subscription_preferences'], NULL) AS preferences
    FROM chosen JOIN mail_attribute_maps USING (internal_customer_id)
)
SELECT contact_key,
       @topic_status(1) AS daily_newsletter,
       @topic_status(2) AS weekly_newsletter,
       @topic_status(3) AS indepth_newsletter,
       @topic_status(4) AS deals_newsletter,
       @topic_status(5) AS outlook_newsletter,
       @topic_status(6) AS markets_newsletter,
       len([1 FOR topic IN range(1, 7) IF @topic_status(topic) = 'subscribed'])::INT
           AS newsletters_subscribed,
       CASE WHEN has['unsubscribed'] = 'true' THEN 'unsubscribed' WHEN suppressed THEN 'suppressed'
            WHEN internal_customer_id IS NULL THEN 'not_in_source' ELSE 'reachable'
       END AS email_reachability,
       coalesce(has['Whatsapp_Optin'], 'No') AS whatsapp_optin,
       @strict_date(has['Plus_Membership_Expiry_Date']) AS plus_expiry_date
FROM dim_contact LEFT JOIN mail USING (email)
