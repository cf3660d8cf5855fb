lower(@trimmed($x))
