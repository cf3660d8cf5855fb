CASE WHEN @folded($x) NOT IN (
    '', 'undefined', 'na', 'n/a', 'null', 'none', 'nan', 'test', 'testing', 'tbd', 'xxx', 'asdf',
    'abc', 'not applicable', 'other', 'others', '-', '--', '.', '...', '?'
) THEN @trimmed($x) END
