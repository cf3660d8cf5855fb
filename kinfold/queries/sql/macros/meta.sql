list_max([entry.meta_value FOR entry IN meta IF entry.meta_key = $x])
