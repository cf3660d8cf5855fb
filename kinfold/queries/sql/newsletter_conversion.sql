SELECT newsletter, count(contact_key) AS subscribers, count(*) FILTER (total_orders > 0) AS paying,
       ((2000 * paying + subscribers) // nullif(2 * subscribers, 0)) / 10 AS conversion_pct
FROM unnest(['daily', 'weekly', 'indepth', 'deals', 'outlook', 'markets']) t(newsletter)
LEFT JOIN (
    FROM contact_subscriptions UNPIVOT (status FOR heading IN (COLUMNS('_newsletter$')))
) ON heading = newsletter || '_newsletter' AND status = 'subscribed'
LEFT JOIN contact_order_rollup USING (contact_key)
GROUP BY newsletter
