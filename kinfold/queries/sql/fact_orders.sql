SELECT origin, source_order_id, order_id, email, contact_key,
       lines.* EXCLUDE (origin, source_order_id, order_id, email)
FROM all_order_lines lines LEFT JOIN dim_contact USING (email)
