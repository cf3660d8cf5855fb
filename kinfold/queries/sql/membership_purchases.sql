WITH bought AS (
    SELECT contact_key, @key_day(order_date_key) AS bought_on,
           max(MAP {'Monthly': 1, 'Quarterly': 3, 'Annual': 12, '2 Year': 24, '3 Year': 36}[
               membership_duration]) AS plan_length
    FROM fact_orders
    WHERE product_type = 'membership' AND is_completed = 1 AND order_date_key <= 20260615
      AND contact_key IS NOT NULL
    GROUP BY ALL HAVING plan_length IS NOT NULL
), covered AS (
    SELECT *,
           (SELECT max(b.bought_on + to_months(b.plan_length))::DATE FROM bought b
            WHERE b.contact_key = a.contact_key AND b.bought_on <= a.bought_on) AS paid_until,
           (SELECT min(b.bought_on) FROM bought b
            WHERE b.contact_key = a.contact_key AND b.bought_on > a.bought_on) AS next_on
    FROM bought a
)
SELECT *, coalesce(next_on, DATE '2026-06-15') > paid_until + 7 AS lapsed FROM covered
