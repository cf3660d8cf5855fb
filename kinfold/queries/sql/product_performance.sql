SELECT product_name, product_type, membership_duration, count(*) AS order_lines,
       sum(is_completed)::BIGINT AS completed, sum(is_refunded)::BIGINT AS refunded,
       sum(is_cancelled)::BIGINT AS cancelled,
       round(@money(net_revenue * is_completed))::DECIMAL(28, 0) AS revenue
FROM all_order_lines GROUP BY ALL
