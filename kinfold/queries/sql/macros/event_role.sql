CASE WHEN regexp_matches(lower($x), '\bsponsor\b') THEN 'sponsor'
     WHEN regexp_matches(lower($x), '\bspeaker\b') THEN 'speaker'
     WHEN regexp_matches(lower($x), '\b(application|submissions?)\b|onboarding form') THEN 'applicant'
     WHEN regexp_matches(lower($x), '\bagenda\b') THEN 'attendee'
     ELSE 'registrant' END
