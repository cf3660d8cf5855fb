coalesce(
    try_cast(regexp_extract($x, '(\d+(\.\d+)?) *(crores?|cr|lakhs?)\b', 1) AS DECIMAL(28, 12))
        * IF(regexp_extract($x, '(\d+(\.\d+)?) *(crores?|cr|lakhs?)\b', 3) LIKE 'cr%',
             10000000, 100000),
    try_cast(regexp_extract(@trimmed($x), '^\d+(\.\d+)?$') AS DECIMAL(38, 12))
)::DECIMAL(28, 2)
