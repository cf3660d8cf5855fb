CASE WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d') THEN try_cast($x AS DATE) END
