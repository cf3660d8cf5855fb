sign(count(*) FILTER (metric = $x))::INT
