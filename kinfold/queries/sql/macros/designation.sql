CASE WHEN @scrubbed($x) IS NULL OR length(@trimmed($x)) < 3 OR @folded($x) IN (
         'student', 'self', 'self employed', 'self-employed', 'unemployed', 'homemaker',
         'housewife', 'retired') THEN NULL
     WHEN regexp_full_match(@folded($x), 'co[ -]?founder( & ?| and )ceo') THEN 'Co-Founder & CEO'
     WHEN regexp_full_match(@folded($x), 'co[ -]?founder') THEN 'Co-Founder'
     WHEN regexp_full_match(@folded($x), 'founder( & ?| and |/)ceo') THEN 'Founder & CEO'
     ELSE coalesce(
         MAP {
             'executive': 'CEO', 'financial': 'CFO', 'technology': 'CTO', 'operating': 'COO',
             'marketing': 'CMO', 'product': 'CPO', 'people': 'CHRO'
         }[regexp_extract(@folded($x), '^chief (\w+) officer$', 1)],
         array_to_string([
             CASE WHEN lower(token) = 'saas' THEN 'SaaS'
                  WHEN upper(token) IN (
                      'CEO', 'CTO', 'CFO', 'COO', 'CMO', 'VP', 'AVP', 'SVP', 'MD', 'GM', 'HR', 'IT',
                      'AI', 'ML', 'UX', 'UI', 'B2B') THEN upper(token)
                  ELSE token END
             FOR token IN regexp_extract_all(@titled(@squeezed(@trimmed($x))), '\w+|\W')], '')) END
