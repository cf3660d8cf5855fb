WITH posts AS (
    SELECT *, IF(post_type = 'shop_order', 'order', 'product') AS kind FROM shop_posts
    WHERE post_type IN ('shop_order', 'product', 'product_variation')
)
SELECT kind || 's' AS bronze_table, post_id, post_type AS field_name, post_status AS field_value
FROM posts
UNION ALL
SELECT kind || '_meta', post_id, m.meta_key, m.meta_value FROM posts, unnest(meta) t(m)
UNION ALL
SELECT 'order_items', post_id, i.order_item_type, i.order_item_name
FROM shop_posts, unnest(order_items) t(i)
