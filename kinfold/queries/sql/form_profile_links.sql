WITH answers AS (SELECT * FROM form_entry_meta JOIN form_field_detection USING (form_id, meta_key))
SELECT @folded(a.meta_value) AS email, b.meta_value AS linkedin_url, entry_id, date_created
FROM form_entries
JOIN answers a USING (entry_id, form_id)
JOIN answers b USING (entry_id, form_id)
WHERE a.kind = 'email' AND contains(a.meta_value, '@')
  AND b.kind = 'linkedin' AND contains(lower(b.meta_value), 'linkedin.invalid/in/')
QUALIFY row_number() OVER (
    PARTITION BY email ORDER BY date_created DESC NULLS LAST, entry_id DESC, linkedin_url DESC) = 1
