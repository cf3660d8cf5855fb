SELECT body ->> 'id' AS response_id, fetch_id, fetched_at, body ->> 'formId' AS form_id,
       body ->> 'formName' AS form_name, @iso_time(body ->> 'submittedAt') AS submitted_at, body
FROM json_objects
WHERE feed = 'surveys' AND response_id IS NOT NULL
  AND (body ->> 'formStatus') IS DISTINCT FROM 'DRAFT'
  AND json_extract(body, 'isCompleted')::VARCHAR IS DISTINCT FROM 'false'
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fetched_at, fetch_id) = 1
