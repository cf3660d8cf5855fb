'+91' || nullif(regexp_extract(
    ltrim(regexp_replace($x, '[\t-\r ().+-]', '', 'g'), '0'), '^(91)?([6-9][0-9]{9})$', 2), '')
