json_extract_string(body, '$.properties.' || $x)
