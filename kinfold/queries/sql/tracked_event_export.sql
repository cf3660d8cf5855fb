WITH happenings (contact_key, event_type, date_key, subject, record) AS (
    SELECT contact_key, IF(product_type = 'membership', 'membership_purchased', 'order_placed'),
           order_date_key, product_name,
           concat_ws('|', origin, source_order_id, order_date_key, product_name)
    FROM fact_orders WHERE is_completed = 1
    UNION
    SELECT contact_key, 'event_registered', reg_date_key, event_name,
           source_system || '|' || registration_id
    FROM fact_event_attendance
    UNION
    SELECT contact_key, 'message_bounced', activity_date_key, campaign_name, delivery_id
    FROM fact_marketing_touchpoints WHERE bounced = 1
)
SELECT md5(unified_contact_id || '|' || event_type || '|' || record) AS event_id,
       unified_contact_id, email, event_type, @key_day(date_key) AS event_date, subject
FROM happenings JOIN dim_contact USING (contact_key) ANTI JOIN contact_opt_outs USING (contact_key)
WHERE date_key IS NOT NULL
