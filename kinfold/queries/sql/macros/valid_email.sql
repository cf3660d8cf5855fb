regexp_full_match($x, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
