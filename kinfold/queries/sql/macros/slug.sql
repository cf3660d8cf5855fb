nullif(regexp_extract(lower($x), 'linkedin\.invalid/in/([a-z0-9_%.-]+)', 1), '')
