SELECT form_id, kind, meta_key,
       count(*) FILTER (IF(kind = 'email', regexp_matches(meta_value, '@[a-zA-Z0-9.-]+\.'),
                           contains(lower(meta_value), 'linkedin.invalid/in/'))) AS hits,
       count(*) AS total
FROM (SELECT *, unnest(['email', 'linkedin']) AS kind FROM form_entry_meta)
WHERE meta_key IS NOT NULL
GROUP BY form_id, kind, meta_key
HAVING IF(kind = 'email',
          regexp_full_match(replace(meta_key, '.', ''), '\d+') AND total > 50 AND hits / total > 0.5,
          total > 20 AND hits / total >= 0.7)
QUALIFY row_number() OVER (PARTITION BY form_id, kind ORDER BY hits DESC, meta_key) = 1
