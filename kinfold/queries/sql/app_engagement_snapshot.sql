SELECT email, profile_id, file_id, record_no, @strict_date(last_seen[:10]) AS last_seen_date,
       @amount(cells['ltv']) AS app_ltv, @whole_number(cells['no_of_sessions']) AS app_sessions
FROM app_export_load JOIN export_records USING (file_id, record_no)
WHERE email IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY email ORDER BY last_seen DESC NULLS LAST, file_id DESC, record_no DESC) = 1
