SELECT fetch_id, feed, fetched_at, body
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM api_payloads)
WHERE json_type(body) = 'OBJECT'
