SELECT file_id, record_no, cells['Order ID'] AS order_id,
       timezone('UTC', try_strptime(
           cells['Order Date'], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])) AS order_date,
       cells['Order Status'] AS order_status, lower(cells['Billing Email Address']) AS email,
       coalesce(cells['Billing Company'], cells['_billing_company_name']) AS company_name,
       coalesce(cells['_billing_designation'], cells['billing_designation']) AS designation,
       cells['Product Name'] AS product_name,
       @amount(replace(cells['Order Total'], ',', '')) AS order_total,
       @amount(replace(cells['Item Total'], ',', '')) AS item_total,
       CASE WHEN @amount(replace(cells['Refund Total'], ',', '')) > 0
                THEN @amount(replace(cells['Refund Total'], ',', ''))
            WHEN order_status = 'wc-refunded' THEN coalesce(order_total, 0)
            ELSE 0 END AS refund_total
FROM export_records
WHERE file_kind = 'history' AND @valid_email(email)
  AND NOT regexp_matches(email, 'test|example|sample|mailinator')
  AND lower(designation) IS DISTINCT FROM 'test'
