SELECT calendar_days.*, count(origin) AS order_lines, @money(net_revenue * is_completed) AS revenue
FROM calendar_days LEFT JOIN all_order_lines ON order_date_key = date_key
GROUP BY ALL
