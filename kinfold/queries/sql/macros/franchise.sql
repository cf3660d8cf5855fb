CASE WHEN $x ILIKE '%academy%' THEN 'Academy'
     WHEN $x ILIKE '%retail summit%' THEN 'Retail Summit'
     WHEN $x ILIKE '%robotics%' THEN 'Robotics Summit'
     WHEN $x ILIKE '%fintech%' THEN 'Fintech Summit'
     WHEN $x ILIKE '%launchpad%' THEN 'Launchpad'
     WHEN $x ILIKE '%ai workshop%' THEN 'AI Workshop'
     WHEN $x ILIKE '%startup spotlight%' THEN 'Startup Programs'
     WHEN $x ILIKE '%webinar%' THEN 'Webinars'
     WHEN regexp_matches(lower($x), '^(select|enabler|investor|all access|growth)\b')
         THEN 'Retail Summit'
     WHEN $x ILIKE '%summit%' THEN 'Other Summits'
     ELSE 'Other Events' END
