WITH touches (contact_key, title, kind, paid) AS (
    SELECT contact_key, product_name, product_type, true FROM fact_orders
    WHERE product_type = 'membership' AND is_successful = 1
    UNION ALL
    SELECT contact_key, franchise, IF(event_format = 'program', 'program', 'event'), is_paid
    FROM event_participation
    UNION ALL
    SELECT contact_key, form_name, 'content', false FROM fact_form_submissions
    WHERE form_category IN ('Newsletter', 'Report Download', 'Giveaway')
)
SELECT contact_key, count(DISTINCT title) AS properties, @listed(title) AS property_names,
       count(DISTINCT title) FILTER (kind = 'membership') AS membership_properties,
       count(DISTINCT title) FILTER (kind = 'event') AS event_properties,
       count(DISTINCT title) FILTER (kind = 'program') AS program_properties,
       count(DISTINCT title) FILTER (kind = 'content') AS content_properties,
       count(DISTINCT title) FILTER (paid) AS paid_properties,
       @listed(IF(paid, title, NULL)) AS paid_property_names, @listed(kind) AS property_types
FROM touches WHERE contact_key IS NOT NULL GROUP BY contact_key
