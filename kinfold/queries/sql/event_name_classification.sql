SELECT event_name,
       @franchise(event_name) AS franchise,
       @event_format(event_name) AS event_format,
       @event_role(event_name) AS event_role,
       @pass_tier(event_name) AS pass_tier,
       @name_edition(event_name) AS name_edition
FROM (
    SELECT title AS event_name FROM form_defs
    UNION SELECT unnest(order_items).order_item_name FROM shop_posts)
WHERE @trimmed(event_name) <> ''
