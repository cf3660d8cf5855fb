WITH moments (contact_key, paid, moment) AS (
    SELECT contact_key, is_paid,
           coalesce(next_edition_date, (interaction_date + INTERVAL 12 MONTH)::DATE)
    FROM event_participation LEFT JOIN franchise_calendar USING (franchise, edition)
    UNION ALL SELECT contact_key, true, plus_expiry_date FROM contact_subscriptions
    UNION ALL SELECT contact_key, true, last_purchase_date FROM contact_order_rollup
    UNION ALL SELECT contact_key, false, last_form_date FROM contact_activity_rollup
    UNION ALL SELECT contact_key, false, last_open_date FROM contact_activity_rollup
    UNION ALL
    SELECT contact_key, false, last_seen_date
    FROM dim_contact JOIN app_engagement_snapshot USING (email)
    UNION ALL SELECT contact_key, unnest([true, false]), DATE '1900-01-01' FROM dim_contact
)
SELECT contact_key, max(moment) FILTER (paid) AS paid_anchor,
       max(moment) FILTER (NOT paid) AS nonpaid_anchor
FROM moments WHERE contact_key IS NOT NULL GROUP BY contact_key
