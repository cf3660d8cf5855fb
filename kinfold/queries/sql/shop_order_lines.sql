WITH lines AS (
    SELECT post_id, post_date, post_status, unnest(order_items, recursive := true),
           list_max([@folded(m.meta_value) FOR m IN meta IF m.meta_key = '_billing_email']) AS email,
           list_max([@amount(m.meta_value) FOR m IN meta IF m.meta_key = '_order_total']) AS gross,
           list_max([@amount(m.meta_value) FOR m IN meta IF m.meta_key = '_cart_discount']) AS cut
    FROM shop_posts WHERE post_type = 'shop_order'
)
SELECT post_id AS order_id, order_item_id, post_date AS order_date, post_status AS order_status,
       email,
       coalesce([product FOR product IN [
           'Reader Plus', 'Insight Pro', 'Membership Addon', 'Contact Addon', 'Credit Topup']
           IF contains(lower(order_item_name), lower(product))][1], order_item_name) AS product_name,
       CASE WHEN regexp_matches(order_item_name, '(?i)reader plus|insight pro') THEN 'membership'
            WHEN regexp_matches(order_item_name, '(?i)addon|topup') THEN 'addon'
            WHEN @is_ticket(order_item_name) THEN 'event'
            WHEN order_item_name ILIKE '%test%' THEN 'test' ELSE 'other' END AS product_type,
       CASE WHEN order_item_name ILIKE '%3 year%' THEN '3 Year'
            WHEN order_item_name ILIKE '%2 year%' THEN '2 Year'
            WHEN regexp_matches(order_item_name, '(?i)yearly|annual') THEN 'Annual'
            WHEN order_item_name ILIKE '%quarterly%' THEN 'Quarterly'
            WHEN order_item_name ILIKE '%monthly%' THEN 'Monthly'
            WHEN regexp_matches(order_item_name, '(?i)trial|free') THEN 'Trial'
       END AS membership_duration,
       coalesce(gross, 0)::DECIMAL(18, 2) AS order_total,
       greatest(order_total - coalesce(cut, 0), 0)::DECIMAL(18, 2) AS net_revenue
FROM lines
WHERE order_item_type = 'line_item' AND @trimmed(order_item_name) <> '' AND product_type <> 'test'
  AND (email IS NULL OR NOT (email LIKE '%test%' OR email LIKE '%@ourdesk.invalid'))
