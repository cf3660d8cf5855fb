first($x ORDER BY standing, $x DESC) FILTER ($x IS NOT NULL)
