SELECT email, length_in_months, net_revenue::DOUBLE / length_in_months AS share,
       (date_trunc('month', @utc_day(order_date)) + to_months(n::INT))::DATE AS month_start
FROM (
    SELECT *, MAP {'Monthly': 1, 'Quarterly': 3, 'Annual': 12, '2 Year': 24, '3 Year': 36}[
        membership_duration] AS length_in_months
    FROM shop_order_lines
), unnest(range(length_in_months)) t(n)
WHERE product_type = 'membership' AND order_status = 'wc-completed' AND order_date IS NOT NULL
  AND email <> ''
