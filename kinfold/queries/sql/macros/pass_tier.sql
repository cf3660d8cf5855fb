CASE WHEN regexp_matches(lower($x), 'all[ _-]?access') THEN 'All Access'
     ELSE [tier FOR tier IN ['Growth', 'Live', 'Select', 'Enabler', 'Investor']
           IF regexp_matches(lower($x), '\b' || lower(tier) || '\b')][1]
END
