CASE WHEN regexp_full_match($x, '[0-9]{1,14}') THEN timezone('UTC', epoch_ms(try_cast($x AS BIGINT)))
     ELSE @iso_time($x) END
