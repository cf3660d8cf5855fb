WITH turns AS (
    SELECT contact_key, max(event_date) FILTER (event_name = 'plus_expired') AS churned_date,
           max(event_date) FILTER (after_lapse) AS reactivated_date
    FROM renewal_event_export GROUP BY contact_key
), memberships AS (
    SELECT *, min(bought_on) OVER (PARTITION BY contact_key) AS plus_started_date
    FROM membership_purchases QUALIFY next_on IS NULL
), mail AS (
    SELECT email, max(source_id) AS internal_customer_id FROM contact_records
    WHERE source_system = 'mail' GROUP BY email
)
SELECT contact_key, coalesce(NOT lapsed, false) AS is_plus_member,
       CASE WHEN NOT is_plus_member THEN 'none' WHEN plan_length < 12 THEN 'monthly' ELSE 'annual'
       END AS plus_tier,
       plus_started_date,
       CASE WHEN lapsed THEN 'expired'
            WHEN is_plus_member THEN IF(
                paid_until <= DATE '2026-07-15' OR status = 'active_cancelling',
                'at-risk', 'renewing')
       END AS renewal_status,
       churned_date IS NOT NULL AS has_churned, churned_date, reactivated_date,
       CASE WHEN is_plus_member THEN 'customer' WHEN has_churned THEN 'churned'
            WHEN total_orders > 0 THEN 'customer'
            ELSE coalesce(
                MAP {'customer': 'customer', 'salesqualifiedlead': 'SQL', 'opportunity': 'SQL',
                     'marketingqualifiedlead': 'MQL', 'lead': 'lead', 'subscriber': 'subscriber'
                }[crm_lifecycle_stage],
                IF(newsletters_subscribed > 0, 'subscriber', 'anonymous'))
       END AS lifecycle_stage
FROM wide_contacts
LEFT JOIN memberships USING (contact_key)
LEFT JOIN turns USING (contact_key)
LEFT JOIN mail USING (email)
LEFT JOIN membership_lifecycle USING (internal_customer_id)
