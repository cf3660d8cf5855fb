SELECT test_name, target, failures::BIGINT AS failures, failures = 0 AS passed
FROM (VALUES
    ('unique', 'mail_people.internal_customer_id', (SELECT count(*) FROM (
        SELECT 1 FROM mail_people GROUP BY internal_customer_id HAVING count(*) > 1))),
    ('unique', 'mail_deliveries.delivery_id', (SELECT count(*) FROM (
        SELECT 1 FROM mail_deliveries GROUP BY delivery_id HAVING count(*) > 1))),
    ('unique', 'mail_metrics.event_id', (SELECT count(*) FROM (
        SELECT 1 FROM mail_metrics GROUP BY event_id HAVING count(*) > 1))),
    ('not_null', 'form_entries.date_created',
        (SELECT count(*) FROM form_entries WHERE date_created IS NULL)),
    ('not_null', 'mail_people.email_addr',
        (SELECT count(*) FROM mail_people WHERE email_addr IS NULL)),
    ('not_null', 'mail_metrics.delivery_id',
        (SELECT count(*) FROM mail_metrics WHERE delivery_id IS NULL)),
    ('relationship', 'form_entries.form_id',
        (SELECT count(form_id) FROM form_entries ANTI JOIN form_defs USING (form_id))),
    ('relationship', 'form_entry_meta.entry_id',
        (SELECT count(entry_id) FROM form_entry_meta ANTI JOIN form_entries USING (entry_id))),
    ('relationship', 'mail_deliveries.internal_customer_id',
        (SELECT count(internal_customer_id)
         FROM mail_deliveries ANTI JOIN mail_people USING (internal_customer_id))),
    ('relationship', 'mail_metrics.delivery_id',
        (SELECT count(delivery_id) FROM mail_metrics ANTI JOIN mail_deliveries USING (delivery_id))),
    ('freshness', 'mail_metrics.exported_at',
        (SELECT 1 - sign(count(*)) FROM mail_metrics WHERE @day_key(exported_at) >= 20260614)),
    ('freshness', 'api_payloads.fetched_at',
        (SELECT 1 - sign(count(*)) FROM api_payloads WHERE @day_key(fetched_at) >= 20260614)),
    ('freshness', 'form_entries.date_created',
        (SELECT 1 - sign(count(*)) FROM form_entries WHERE @day_key(date_created) >= 20260614))
) tests (test_name, target, failures)
