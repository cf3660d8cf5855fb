strptime($x::VARCHAR, '%Y%m%d')::DATE
