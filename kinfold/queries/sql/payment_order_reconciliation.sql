SELECT source_store, order_id, order_total, count(payment_id) AS payments,
       @money(amount_inr) AS paid_inr, @money(p.refunded_inr) AS refunded_inr,
       CASE WHEN payments = 0 THEN 'unpaid' WHEN sum(p.refunded_inr) > 0 THEN 'refunded'
            WHEN paid_inr = order_total THEN 'matched' ELSE 'mismatch' END AS outcome
FROM (
    SELECT source_store, order_id, max(order_total) AS order_total, max(email) AS buyer
    FROM store_orders_merge GROUP BY ALL)
LEFT JOIN stream_payment_upsert p
  ON captured AND shop_order_id = order_id AND coalesce(email, notes_email) = buyer
GROUP BY source_store, order_id, order_total
