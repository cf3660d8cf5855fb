SELECT response_id, form_id, form_name, submitted_at,
       coalesce(said['First Name'], said['Name']) AS first_name,
       said['Last Name'] AS last_name,
       coalesce(said['Email'], said['Work Email'], said['Email Address']) AS email,
       coalesce(said['Phone'], said['Phone Number'], said['Mobile'], said['WhatsApp Number'])
           AS phone,
       coalesce(said['Company Name'], said['Startup Name'], said['Company']) AS company_name,
       coalesce(said['Designation'], said['Job Title']) AS designation,
       coalesce(said['City'], said['Location']) AS city,
       coalesce(said['LinkedIn'], said['LinkedIn URL']) AS linkedin_url
FROM first_survey_copies LEFT JOIN survey_answer_maps USING (response_id)
