SELECT unified_contact_id, email,
       CASE WHEN count(*) = 2 THEN 'keep' WHEN month(max(synced)) = 6 THEN 'add' ELSE 'suppress' END
           AS sync_action
FROM (
    SELECT *, unnest([DATE '2026-03-15', DATE '2026-06-15']) AS synced
    FROM dim_contact JOIN contact_subscriptions USING (contact_key)) c
WHERE (email_reachability = 'reachable'
       OR email_reachability <> 'unsubscribed' AND phone IS NOT NULL)
  AND (newsletters_subscribed > 0 OR plus_expiry_date >= synced
       OR EXISTS (
           SELECT 1 FROM fact_marketing_touchpoints t
           WHERE t.contact_key = c.contact_key AND opened = 1
             AND @key_day(activity_date_key) BETWEEN synced - INTERVAL 18 MONTH AND synced)
       OR EXISTS (
           SELECT 1 FROM fact_event_attendance a
           WHERE a.contact_key = c.contact_key
             AND @key_day(reg_date_key) BETWEEN synced - INTERVAL 12 MONTH AND synced))
GROUP BY unified_contact_id, email
