WITH accepted AS (
    SELECT object_id AS crm_contact_id, modified_at, fetch_id,
           @amount(@trimmed(@property('lead_score'))) AS lead_score
    FROM crm_versions
    WHERE feed = 'crm_contacts' AND modified_at IS NOT NULL AND lead_score IS NOT NULL
      AND NOT archived
    QUALIFY coalesce(modified_at > max(modified_at) OVER (
        PARTITION BY object_id ORDER BY fetched_at, fetch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT *, lag(lead_score) OVER (PARTITION BY crm_contact_id ORDER BY modified_at) AS previous_score
FROM accepted
QUALIFY lead_score > 70 AND coalesce(previous_score, 0) <= 70
