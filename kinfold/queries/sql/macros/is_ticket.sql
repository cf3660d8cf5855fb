regexp_matches(lower($x), 'summit|all access|(select|growth|enabler|investor) pass')
