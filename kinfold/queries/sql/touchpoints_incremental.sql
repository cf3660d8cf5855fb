SELECT delivery_id, sent, delivered, opened, clicked, bounced, unsubscribed, dropped,
       IF(activity_date_key >= 20260101 OR delivery_id IN (
              SELECT delivery_id FROM mail_metrics
              WHERE metric IN (
                  'sent', 'delivered', 'opened', 'clicked', 'bounced', 'unsubscribed', 'dropped')
              GROUP BY delivery_id, metric HAVING @day_key(min(exported_at)) >= 20260101),
          2, 1) AS changed_in_run
FROM flagged_deliveries
