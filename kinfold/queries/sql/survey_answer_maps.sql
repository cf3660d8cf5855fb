SELECT response_id, map(list(question), list(response_text)) AS said
FROM survey_answers_long WHERE response_text <> '' GROUP BY response_id
