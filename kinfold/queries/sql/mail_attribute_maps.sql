WITH greatest_values AS (
    SELECT internal_customer_id, a.attribute_name AS name, max(a.attribute_value) AS value
    FROM mail_people, unnest(attributes) t(a) WHERE name IS NOT NULL GROUP BY ALL
), maps AS (
    SELECT internal_customer_id, map(list(name), list(value)) AS has
    FROM greatest_values GROUP BY ALL
), people AS (
    SELECT internal_customer_id, max(email_addr) AS email_addr, bool_or(suppressed) AS suppressed
    FROM mail_people GROUP BY ALL
)
SELECT * FROM people LEFT JOIN maps USING (internal_customer_id)
