SELECT internal_customer_id, newsletter, @folded(a.attribute_value) AS status, source_field
FROM (SELECT internal_customer_id, unnest(attributes) AS a FROM mail_people)
JOIN (VALUES
    ('daily', 1, 'Daily_Newsletter_Status'), ('daily', 2, 'daily_newsletter_status'),
    ('weekly', 1, 'Weekly_Newsletter_Status'),
    ('indepth', 1, 'Indepth_Newsletter_Status'), ('indepth', 2, 'InDepth_Newsletter_Status'),
    ('markets', 1, 'Market_Newsletter_Status'), ('marketing', 1, 'Marketing_Email_Status'),
    ('lead_magnet', 1, 'Lead_Magnet_Status'), ('lead_magnet', 2, 'Lead_Magnet2_Status')
) fields (newsletter, choice, source_field) ON source_field = a.attribute_name
WHERE status <> ''
QUALIFY row_number() OVER (
    PARTITION BY internal_customer_id, newsletter ORDER BY choice, status DESC) = 1
