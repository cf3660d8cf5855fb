CASE WHEN @trimmed($x) LIKE '[%]' THEN NULL
     WHEN regexp_matches(lower($x), 'founder|owner|promoter') THEN 'Founder'
     WHEN regexp_matches(lower($x), '\b(ceo|cfo|cto|coo|cmo|cpo|chro|cxos?)\b|chief|president\b')
       OR regexp_matches(lower($x), '(top|senior)[ _-]?management') THEN 'C-Suite'
     WHEN regexp_matches(lower($x), '\b(vp|gm)\b|director|general manager|head of') THEN 'VP/Director'
     WHEN regexp_matches(lower($x), '(senior|sr\.?) manager') THEN 'Senior'
     WHEN regexp_matches(lower($x), 'manager|middle[ _-]?management') THEN 'Manager'
     WHEN regexp_matches(lower($x), 'analyst|associate') THEN 'Associate'
     WHEN regexp_matches(lower($x), 'junior|trainee|entry[ _-]?level') THEN 'Junior'
     WHEN regexp_matches(lower($x), 'intern\b|internship') THEN 'Intern'
     WHEN regexp_matches(lower($x), 'student') THEN 'Student'
     WHEN regexp_matches(lower($x), 'investor|venture|angel') THEN 'Investor'
     WHEN regexp_matches(lower($x), '\bpartner\b') THEN 'Partner'
     WHEN regexp_matches(lower($x), 'researcher|professor') THEN 'Researcher'
     WHEN regexp_matches(lower($x), 'consultant|advisor') THEN 'Consultant'
     WHEN regexp_matches(lower($x), 'government|policy[ _-]?maker') THEN 'Government'
     WHEN regexp_matches(lower($x), 'enthusiast') THEN 'Startup Enthusiast' END
