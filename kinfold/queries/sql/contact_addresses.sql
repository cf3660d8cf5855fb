SELECT unified_contact_id, kind, value, count(*) AS records, max(seen_at) AS last_seen_at
FROM (SELECT unified_contact_id, seen_at, unnest(['email', 'phone']) AS kind,
             unnest([email, phone]) AS value
      FROM resolved_records)
WHERE value IS NOT NULL GROUP BY ALL
