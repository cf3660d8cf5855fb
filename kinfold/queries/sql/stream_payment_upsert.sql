SELECT payment_id, fetch_id, created_at, amount_inr, refunded_inr, status, captured, email,
       notes_email, shop_order_id
FROM payment_versions
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
