SELECT source_system, submission_id, contact_key, submit_date_key, form_id, form_name, form_category
FROM all_submissions LEFT JOIN dim_contact USING (email)
