array_to_string(list_transform(
    regexp_extract_all($x, '(?s)[^\t-\r\x{85}\p{Z}!-&\x28-/:-@\[-`{-~]+|.'),
    lambda word: upper(word[1]) || lower(word[2:])), '')
