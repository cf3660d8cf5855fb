SELECT contact_key, count(*) FILTER (is_completed = 1) AS total_orders, count(*) AS attempted_orders,
       count(*) FILTER (is_completed + is_refunded = 0) AS abandoned_orders,
       count(*) FILTER (is_refunded = 1) AS refunded_orders,
       count(*) FILTER (is_cancelled = 1) AS cancelled_orders,
       count(*) FILTER ((is_completed, product_type) = (1, 'membership')) AS membership_orders,
       count(*) FILTER ((is_completed, product_type) = (1, 'addon')) AS addon_orders,
       @money(net_revenue * is_completed) AS total_revenue,
       @money(net_revenue * is_refunded) AS total_refunds,
       @money(net_revenue * (is_completed - is_refunded)) AS net_ltv,
       @money(net_revenue * is_completed * (product_type = 'membership')::INT) AS membership_revenue,
       @key_day(max(order_date_key)) AS last_order_date,
       @key_day(max(order_date_key) FILTER (is_completed = 1)) AS last_purchase_date
FROM fact_orders WHERE contact_key IS NOT NULL GROUP BY contact_key
