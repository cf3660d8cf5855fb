SELECT breakdown, label, count(*) AS order_lines, sum(is_completed)::BIGINT AS completed,
       sum(is_refunded)::BIGINT AS refunded, sum(is_cancelled)::BIGINT AS cancelled,
       round(@money(earned))::DECIMAL(28, 0) AS revenue,
       round(avg(earned))::DECIMAL(28, 0) AS avg_order
FROM (
    SELECT *, IF(is_completed = 1, net_revenue, NULL) AS earned,
           unnest(['total', 'order_status', 'product_name', 'membership_duration']) AS breakdown,
           unnest(['all', order_status, product_name, membership_duration]) AS label
    FROM all_order_lines)
WHERE NOT (breakdown = 'membership_duration' AND label IS NULL)
GROUP BY breakdown, label
