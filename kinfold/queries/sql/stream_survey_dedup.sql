SELECT response_id, fetch_id, fetched_at, form_id, submitted_at FROM first_survey_copies
