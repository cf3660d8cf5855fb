WITH moments AS (
    SELECT object_id AS crm_contact_id, modified_at AS valid_from,
           @folded(@property('email')) AS email, @property('jobtitle') AS designation,
           @property('lifecyclestage') AS lifecycle_stage, archived,
           json_array(email, designation, lifecycle_stage, archived)::VARCHAR AS state
    FROM crm_versions WHERE feed = 'crm_contacts' AND modified_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY object_id, modified_at ORDER BY fetched_at DESC, fetch_id DESC) = 1
), changes AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY crm_contact_id ORDER BY valid_from)
)
SELECT crm_contact_id, valid_from,
       lead(valid_from) OVER (PARTITION BY crm_contact_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, email, designation, lifecycle_stage, archived
FROM changes
