WITH fields AS (
    SELECT form_id, unnest(json_extract(IF(json_valid(display_meta), display_meta, NULL),
                                        '$.fields[*]')) AS f
    FROM form_defs
), elements AS (
    SELECT form_id, f ->> 'id' AS field_id, f ->> 'type' AS field_type, f ->> 'type' AS shape,
           lower(coalesce(f ->> 'adminLabel', f ->> 'label', f ->> 'inputName', '')) AS label
    FROM fields
    UNION ALL
    SELECT form_id, i ->> 'id', f ->> 'type', (f ->> 'type') || ' input ' || right(i ->> 'id', 2),
           lower(coalesce(i ->> 'customLabel', i ->> 'label', i ->> 'name', ''))
    FROM fields, unnest(json_extract(f, '$.inputs[*]')) t(i)
)
SELECT form_id, field_id, field_type, label,
       CASE WHEN shape = 'email' OR label LIKE '%email%' OR label LIKE '%e-mail%' THEN 'email'
            WHEN shape = 'name input .3' OR label LIKE 'first name%' THEN 'first_name'
            WHEN shape = 'name input .6' OR label LIKE 'last name%' OR label LIKE 'surname%'
                THEN 'last_name'
            WHEN shape = 'name' OR label IN ('name', 'full name', 'your name') THEN 'full_name'
            WHEN shape = 'phone' OR label LIKE '%phone%' OR label LIKE '%mobile%' THEN 'phone'
            WHEN label LIKE 'company%' OR label LIKE 'organisation%' OR label LIKE 'startup%'
              OR label LIKE 'where do you work%' THEN 'company_name'
            WHEN label LIKE 'designation%' OR label LIKE 'job title%' OR label LIKE 'role%'
                THEN 'designation'
            WHEN label LIKE 'seniority%' OR label LIKE 'level%' THEN 'seniority'
            WHEN label LIKE '%linkedin%' THEN 'linkedin_url'
            WHEN shape = 'address input .3' THEN 'city'
            WHEN shape = 'address input .4' THEN 'state'
            WHEN shape = 'address input .6' THEN 'country'
            WHEN label LIKE 'city%' OR label LIKE 'location%' THEN 'city'
            WHEN label LIKE 'industry%' OR label LIKE 'sector%' THEN 'industry'
            WHEN label = 'source' OR label LIKE '%utm%' OR label LIKE '%you hear%' THEN 'lead_source'
       END AS canonical_field
FROM elements WHERE field_id IS NOT NULL
