SELECT source_store, cells['Order ID'] AS order_id, cells['Product ID'] AS product_id,
       timezone('UTC', try_strptime(cells['Order Date'], '%Y-%m-%d %H:%M:%S')) AS order_date,
       cells['Order Status'] AS order_status, @amount(cells['Order Total']) AS order_total,
       lower(cells['Billing Email Address']) AS email, cells['Product Name'] AS product_name,
       IF(@amount(cells['Quantity']) IS NULL, NULL,
          try_cast(split_part(cells['Quantity'], '.', 1) AS BIGINT)) AS quantity,
       @amount(cells['Item Total']) AS item_total, year(@utc_day(order_date))::VARCHAR AS edition
FROM export_records
WHERE file_kind = 'store' AND NOT is_short AND source_store IS NOT NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_store, order_id, product_id
    ORDER BY received_at DESC, file_id DESC, record_no DESC) = 1
