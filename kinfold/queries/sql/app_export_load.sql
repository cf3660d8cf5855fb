SELECT file_id, record_no, coalesce(cells['id'], cells['uid']) AS profile_id,
       lower(coalesce(cells['email_standard'], cells['work_email'], cells['personal_email']))
           AS email,
       coalesce(cells['phone_number'], cells['mobile_number_standard']) AS phone,
       coalesce(cells['linkedin_profile_url'], cells['linkedinurl']) AS linkedin_url,
       cells['last_known_city'] AS city, cells['first_name'] AS first_name,
       cells['last_name'] AS last_name, cells['company_name'] AS company_name,
       cells['designation'] AS designation, cells['last_seen'] AS last_seen
FROM export_records WHERE file_kind = 'app' AND NOT is_short
