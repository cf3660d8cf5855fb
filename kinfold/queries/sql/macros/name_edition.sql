coalesce(
    nullif(regexp_extract($x, '\b20\d\d\b'), ''),
    nullif(regexp_extract($x, '\b\d+\.\d+\b'), ''),
    nullif(regexp_extract(lower($x), '(\d+)(st|nd|rd|th) edition', 1), ''),
    'Season ' || nullif(regexp_extract(lower($x), 'season (\d+)', 1), ''))
