WITH paid AS (SELECT fetch_id, body FROM json_objects WHERE feed = 'payments')
SELECT *, (SELECT count(*) FROM paid) AS total FROM (
    (SELECT 'field' AS scope, field_name, count(DISTINCT fetch_id) AS payloads
     FROM paid, unnest(json_keys(body)) t(field_name)
     WHERE json_extract(body, '$."' || field_name || '"')::VARCHAR NOT IN ('null', '""', '[]', '{}')
     GROUP BY field_name ORDER BY payloads DESC, field_name LIMIT 40)
    UNION ALL
    SELECT 'notes', field_name, count(DISTINCT fetch_id)
    FROM paid, unnest(json_keys(body, '$.notes')) t(field_name) GROUP BY field_name)
