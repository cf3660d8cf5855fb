SELECT contact_key, @franchise(product_name) AS franchise,
       (order_date_key // 10000)::INT AS edition, @pass_tier(product_name) AS pass_tier,
       product_name AS pass_name, is_completed = 1 AS is_paid,
       count(*) OVER grain AS ticket_lines, sum(is_completed) OVER grain::BIGINT AS paid_lines
FROM fact_orders WHERE product_type = 'event' AND contact_key IS NOT NULL
WINDOW grain AS (PARTITION BY contact_key, franchise, edition)
QUALIFY row_number() OVER (grain ORDER BY is_paid DESC,
    list_position(['All Access', 'Growth', 'Live', 'Select', 'Enabler'], pass_tier) NULLS LAST,
    order_date_key DESC NULLS LAST, product_name) = 1
