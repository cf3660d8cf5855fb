CASE WHEN regexp_full_match($x, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast($x AS DECIMAL(18, 2)) END
