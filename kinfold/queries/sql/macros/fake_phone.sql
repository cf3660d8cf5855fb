coalesce(regexp_full_match($x, '\+9199999(99999|88888|99990|99991|99998|00000|11111|90000)'), false)
