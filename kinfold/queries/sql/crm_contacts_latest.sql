SELECT object_id AS crm_contact_id, @folded(@property('email')) AS email,
       @property('firstname') AS first_name, @property('lastname') AS last_name,
       @property('phone') AS phone,
       IF(regexp_matches(phone, '^\D*0'), NULL, @phone(phone)) AS phone_e164,
       @property('jobtitle') AS designation, @property('company') AS company_name,
       @property('city') AS city, @property('linkedin_url') AS linkedin_url,
       @property('lifecyclestage') AS lifecycle_stage,
       @amount(@trimmed(@property('lead_score'))) AS lead_score,
       json_extract_string(body, '$.associations.companies.results[*].id') AS company_ids,
       modified_at
FROM crm_current_versions WHERE feed = 'crm_contacts'
