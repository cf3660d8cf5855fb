SELECT body ->> 'id' AS payment_id, fetch_id, fetched_at,
       to_timestamp(try_cast(body ->> 'created_at' AS BIGINT)) AS created_at,
       (coalesce(@amount(body ->> 'amount'), 0) * 0.01)::DECIMAL(18, 2) AS amount_inr,
       (coalesce(@amount(body ->> 'amount_refunded'), 0) * 0.01)::DECIMAL(18, 2) AS refunded_inr,
       (nullif(@amount(body ->> 'fee'), 0) * 0.01)::DECIMAL(18, 2) AS fee_inr,
       body ->> 'status' AS status,
       body ->> 'method' AS method,
       coalesce(json_extract(body, 'captured')::VARCHAR = 'true', false) AS captured,
       nullif(lower(body ->> 'email'), '') AS email,
       nullif(lower(body ->> '$.notes.email'), '') AS notes_email,
       coalesce(nullif(body ->> '$.notes.shop_order_id', ''),
                nullif(body ->> '$.notes.shop_order_number', '')) AS shop_order_id,
       body ->> '$.card.last4' AS card_last4
FROM json_objects
WHERE feed = 'payments' AND payment_id IS NOT NULL
  AND json_type(body, 'created_at') IN ('BIGINT', 'UBIGINT')
