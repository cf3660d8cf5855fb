CASE WHEN regexp_matches(lower($x), '\bworkshop\b') THEN 'workshop'
     WHEN regexp_matches(lower($x), '\bwebinar\b') THEN 'webinar'
     WHEN regexp_matches(lower($x), '\bretreat\b') THEN 'retreat'
     WHEN regexp_matches(lower($x), '\bconclave\b') THEN 'conclave'
     WHEN regexp_matches(lower($x), '\b(submissions?|application|spotlight|program)\b|launchpad')
         THEN 'program'
     WHEN regexp_matches(lower($x), '\bsummit\b') THEN 'summit'
     ELSE 'event' END
