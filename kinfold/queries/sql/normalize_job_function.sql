SELECT user_id,
       CASE WHEN regexp_matches(f, 'engineering|engineer\b|software|developer') THEN 'Engineering'
            WHEN regexp_matches(f, 'product\b') THEN 'Product'
            WHEN regexp_matches(f, 'design\b|\bu[xi]\b') THEN 'Design'
            WHEN regexp_matches(f, '\b(data|ai|ml)\b|analytics') THEN 'Data'
            WHEN regexp_matches(f, 'marketing|growth|brand') THEN 'Marketing'
            WHEN regexp_matches(f, 'sales|business[ _]development') THEN 'Sales & BD'
            WHEN regexp_matches(f, 'finance|accounting') THEN 'Finance & Accounting'
            WHEN regexp_matches(f, 'human resources|\bhr\b|talent|people') THEN 'HR'
            WHEN regexp_matches(f, 'legal|compliance') THEN 'Legal & Compliance'
            WHEN regexp_matches(f, 'consult') THEN 'Consulting'
            WHEN regexp_matches(f, 'research') THEN 'Research'
            WHEN regexp_matches(f, 'founder.?s? office|chief of staff') THEN 'Founders Office'
            WHEN regexp_matches(f, '\br&d\b') THEN 'R&D'
            WHEN regexp_matches(f, 'operations|\bops\b|management') THEN 'Operations'
            ELSE @titled(regexp_replace(f, '[_-]+', ' ', 'g')) END AS job_function,
       CASE WHEN kind IN ('Early Stage Startups', 'Growth Stage Startups', 'Late Stage Startups',
                          'Listed Startups', 'Indian Corporates', 'Investors') THEN kind[:-2]
            WHEN @trimmed(kind) <> '' THEN kind END AS user_type
FROM (
    SELECT user_id, lower(@scrubbed(company_function)) AS f, replace(company_type, '_', ' ') AS kind
    FROM account_fields)
