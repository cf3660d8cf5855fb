WITH raw AS (
    SELECT contact_key,
           (50 * ifnull(membership_orders, 0) + 30 * ifnull(paid_event_tickets, 0))
               * @recency(paid_anchor) AS p,
           (10 * newsletters_subscribed + 8 * ifnull(free_event_registrations, 0)
               + 3 * form_submissions + emails_opened / 2 + 2 * emails_clicked)
               * @recency(nonpaid_anchor) AS n,
           least(100, 2 * p) AS a, least(100, n) AS b
    FROM recency_anchors
    JOIN contact_subscriptions USING (contact_key)
    JOIN contact_activity_rollup USING (contact_key)
    LEFT JOIN contact_order_rollup USING (contact_key)
    LEFT JOIN contact_event_rollup USING (contact_key)
)
SELECT contact_key, round(p, 1) AS paid_score, round(n, 1) AS nonpaid_score,
       round(2 * p + n, 1) AS combined_score, round(a, 1) AS paid_normalized,
       round(b, 1) AS nonpaid_normalized, round((2 * a + b) / 3, 1) AS combined_normalized,
       CASE WHEN p >= 50 OR n >= 100 THEN 'hot' WHEN p >= 5 OR n >= 20 THEN 'engaged'
            WHEN p > 0 OR n > 0 THEN 'passive' ELSE 'dormant' END AS engagement_tier
FROM raw
