CASE WHEN regexp_matches($x, '^\d{4}-\d\d-\d\d.*:.*(Z|[+-][\d:]+)$') THEN try_cast($x AS TIMESTAMPTZ)
     WHEN regexp_matches($x, '^\d{4}-\d\d-\d\d') THEN timezone('UTC', try_cast($x AS TIMESTAMP)) END
