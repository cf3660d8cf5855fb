WITH guests AS (
    SELECT contact_key, franchise, edition, min(interaction_date) AS arrived,
           bool_or(is_paid) AS paid, bool_or(attendance_status IN ('cancelled', 'refunded')) AS quit,
           sum(net_revenue) AS earned, sum(refund_amount) AS returned
    FROM event_participation WHERE contact_key IS NOT NULL AND edition IS NOT NULL GROUP BY ALL
)
SELECT franchise, edition, count(*) AS people, count(*) FILTER (paid) AS paid_people,
       count(*) FILTER (quit AND NOT paid) AS cancelled_people, @money(earned) AS ticket_revenue,
       @money(returned) AS refunds,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM fact_orders o
           WHERE o.contact_key = guests.contact_key AND product_type = 'membership'
             AND is_completed = 1 AND @key_day(order_date_key) BETWEEN arrived AND arrived + 30
       )) AS conversions,
       100 * conversions / people AS conversion_pct
FROM guests GROUP BY franchise, edition
