list_aggregate(list_sort(list_distinct(list($x))), 'string_agg', ', ')
