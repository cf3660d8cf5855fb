CASE WHEN length(@trimmed($x)) BETWEEN 3 AND 120
      AND NOT regexp_matches(lower($x), '@|https?://|www\.')
      AND @folded($x) NOT IN (
          'source', 'student', 'self', 'self employed', 'freelancer', 'unemployed', 'founder',
          'ceo', 'xyz', 'startup', 'retired')
     THEN @scrubbed($x) END
