WITH exported AS (
    SELECT 'history' AS origin, order_id, order_date, order_status, email, product_name,
           IF(@is_ticket(product_name), 'event', 'other') AS product_type, order_total, item_total,
           refund_total
    FROM history_orders_backfill
    UNION ALL
    SELECT 'store', order_id, order_date, order_status, email,
           IF(product_name ILIKE 'academy%', '', 'Academy ' || source_store || ': ') || product_name,
           'event', order_total, item_total, 0
    FROM store_orders_merge WHERE product_name IS NOT NULL
), lines AS (
    SELECT 'live' AS origin, * REPLACE (order_id::VARCHAR AS order_id) FROM shop_order_lines
    UNION ALL BY NAME
    SELECT *, IF(item_total IS NULL, NULL, greatest(item_total, 0)) AS net_revenue FROM exported
    WHERE order_id IS NOT NULL AND coalesce(email, '') NOT LIKE '%@ourdesk.invalid'
)
SELECT origin, lines.order_id AS source_order_id,
       coalesce(@whole_number(lines.order_id),
                ('0x' || md5(origin || '|' || lines.order_id)[:15])::BIGINT) AS order_id,
       email, @day_key(order_date) AS order_date_key, order_status, product_name, product_type,
       membership_duration, order_total, net_revenue,
       IF(order_status = 'wc-completed' OR (origin, order_status) = ('store', 'wc-processing'), 1, 0)
           AS is_completed,
       IF(order_status = 'wc-refunded' OR refund_total > 0, 1, 0) AS is_refunded,
       IF(order_status = 'wc-cancelled', 1, 0) AS is_cancelled,
       IF(order_status IN ('wc-processing', 'wc-completed'), 1, 0) AS is_successful
FROM lines
