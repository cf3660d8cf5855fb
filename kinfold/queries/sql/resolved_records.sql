WITH records AS (SELECT * REPLACE (@phone(phone) AS phone) FROM contact_records),
owners AS (
    SELECT phone, min('uc-' || md5(email)) AS owner_id FROM records WHERE @valid_email(email)
    GROUP BY phone
)
SELECT records.*,
       CASE WHEN @valid_email(email) THEN 'email' WHEN owner_id IS NOT NULL THEN 'phone'
            WHEN phone IS NOT NULL THEN 'new_phone' ELSE 'none' END AS matched_by,
       CASE matched_by WHEN 'email' THEN 'uc-' || md5(email) WHEN 'phone' THEN owner_id
            WHEN 'new_phone' THEN 'uc-ph-' || md5(phone)
            ELSE 'uc-unk-' || md5(concat(source_system, '-', source_id)) END AS unified_contact_id
FROM records LEFT JOIN owners USING (phone)
