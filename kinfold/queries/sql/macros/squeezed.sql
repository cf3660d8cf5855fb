regexp_replace($x, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')
