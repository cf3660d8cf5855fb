coalesce(sum($x), 0)::DECIMAL(28, 2)
