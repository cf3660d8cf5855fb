WITH orders AS (
    SELECT DISTINCT ON (order_id) email, order_date, membership_duration, net_revenue
    FROM shop_order_lines
    WHERE product_type = 'membership' AND order_status = 'wc-completed' AND order_date IS NOT NULL
      AND email <> ''
    ORDER BY membership_duration NULLS FIRST
), members AS (
    SELECT email, first(membership_duration ORDER BY order_date, membership_duration NULLS FIRST)
               AS first_plan,
           count(*) AS purchases, sum(net_revenue) AS paid
    FROM orders GROUP BY email
)
SELECT first_plan, count(*) AS members, count(*) FILTER (purchases > 1) AS renewed_members,
       @money(paid) AS revenue, 100 * renewed_members / count(*) AS renewal_pct,
       avg(paid) AS mean_lifetime_value
FROM members GROUP BY first_plan
