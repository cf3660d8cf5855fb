WITH moments AS (
    SELECT object_id AS crm_contact_id, modified_at AS transition_at,
           @property('lifecyclestage') AS to_stage,
           @amount(@trimmed(@property('lead_score'))) AS lead_score
    FROM crm_versions WHERE feed = 'crm_contacts' AND modified_at IS NOT NULL AND to_stage <> ''
    QUALIFY row_number() OVER (
        PARTITION BY object_id, modified_at ORDER BY fetched_at DESC, fetch_id DESC) = 1
), moves AS (
    SELECT * FROM moments
    QUALIFY to_stage IS DISTINCT FROM
        lag(to_stage) OVER (PARTITION BY crm_contact_id ORDER BY transition_at)
)
SELECT crm_contact_id, transition_at, lag(to_stage) OVER path AS from_stage, to_stage,
       (@utc_day(transition_at) - lag(@utc_day(transition_at)) OVER path)::INT
           AS days_in_previous_stage,
       lead_score
FROM moves WINDOW path AS (PARTITION BY crm_contact_id ORDER BY transition_at)
