WITH questions AS (
    SELECT response_id, unnest(json_extract(body, '$.questions[*]')) AS q FROM first_survey_copies
), responses AS (
    SELECT response_id, form_name, submitted_at, unnest(json_extract(body, '$.responses[*]')) AS r,
           generate_subscripts(json_extract(body, '$.responses[*]'), 1) AS n
    FROM first_survey_copies
)
SELECT responses.response_id, coalesce(q ->> 'title', r ->> 'questionId') AS question, form_name,
       submitted_at, coalesce(nullif(r ->> 'formattedAnswer', ''), r ->> 'answer') AS response_text,
       IF(regexp_full_match(response_text, '-?\d+(\.\d+)?'), try_cast(response_text AS DOUBLE), NULL)
           AS response_numeric
FROM responses
LEFT JOIN questions
  ON questions.response_id = responses.response_id AND (q ->> 'id') = (r ->> 'questionId')
WHERE question IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY responses.response_id, question ORDER BY n DESC) = 1
