WITH touches (contact_key, property_type, property_name, paid, used_on, price) AS (
    SELECT contact_key, product_type, product_name, true, @key_day(order_date_key), net_revenue
    FROM fact_orders WHERE product_type = 'membership' AND is_successful = 1
    UNION ALL
    SELECT contact_key, IF(event_format = 'program', 'program', 'event'), franchise, is_paid,
           interaction_date, net_revenue
    FROM event_participation
    UNION ALL
    SELECT contact_key, 'content', form_name, false, @key_day(submit_date_key), NULL
    FROM fact_form_submissions WHERE form_category IN ('Newsletter', 'Report Download', 'Giveaway')
)
SELECT contact_key, property_type, property_name, count(*) AS interactions,
       count(*) FILTER (paid) AS paid_interactions, min(used_on) AS first_date,
       max(used_on) AS last_date, @money(IF(paid, price, 0)) AS revenue,
       row_number() OVER (
           PARTITION BY contact_key ORDER BY min(used_on) NULLS LAST, property_type, property_name
       )::INT AS discovery_order
FROM touches WHERE contact_key IS NOT NULL GROUP BY contact_key, property_type, property_name
