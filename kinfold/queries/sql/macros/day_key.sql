strftime(@utc_day($x), '%Y%m%d')::BIGINT
