SELECT email,
       NOT coalesce('true' IN (lower(cells['hard_bounce']), lower(cells['unsubscribe'])), false)
           AS email_reachable,
       coalesce(cells['reachability_push'] ILIKE 'true', false) AS push_reachable,
       coalesce(cells['whatsapp_subscription_status'] ILIKE 'subscribed', false)
           AS whatsapp_reachable,
       coalesce(cells['sms_subscription_status'] ILIKE 'subscribed', false) AS sms_reachable,
       email_reachable::INT + push_reachable::INT + whatsapp_reachable::INT + sms_reachable::INT
           AS reachable_channels,
       CASE WHEN email_reachable THEN 'email' WHEN push_reachable THEN 'push'
            WHEN whatsapp_reachable THEN 'whatsapp' WHEN sms_reachable THEN 'sms'
       END AS preferred_channel
FROM app_engagement_snapshot JOIN export_records USING (file_id, record_no)
