WITH interactions AS (
    SELECT contact_key, event_name, 'registered' AS attendance_status, reg_date_key AS date_key,
           @event_role(event_name) AS event_role, NULL AS price
    FROM fact_event_attendance
    UNION ALL
    SELECT contact_key, product_name,
           CASE 1 WHEN is_completed THEN 'paid' WHEN is_refunded THEN 'refunded'
                  WHEN is_cancelled THEN 'cancelled' ELSE 'pending' END,
           order_date_key, 'attendee', net_revenue
    FROM fact_orders WHERE product_type = 'event'
)
SELECT contact_key, @franchise(event_name) AS franchise, (date_key // 10000)::INT AS edition,
       event_role,
       IF(contact_key IS NULL, NULL,
          md5(concat(contact_key, '|', franchise, '|', edition, '|', event_role))) AS event_key,
       event_name, @event_format(event_name) AS event_format, attendance_status,
       @key_day(date_key) AS interaction_date, attendance_status = 'paid' AS is_paid,
       coalesce(sum(price) FILTER (is_paid) OVER grain, 0)::DECIMAL(28, 2) AS net_revenue,
       coalesce(sum(price) FILTER (attendance_status = 'refunded') OVER grain, 0)::DECIMAL(28, 2)
           AS refund_amount
FROM interactions
WINDOW grain AS (PARTITION BY contact_key, franchise, edition, event_role)
QUALIFY row_number() OVER (
    grain ORDER BY is_paid DESC, date_key DESC NULLS LAST, event_name, attendance_status) = 1
