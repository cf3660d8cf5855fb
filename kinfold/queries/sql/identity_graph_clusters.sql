WITH RECURSIVE holdings AS (
    SELECT unified_contact_id AS id, 'phone ' || phone AS link
    FROM resolved_records WHERE phone IS NOT NULL AND NOT @fake_phone(phone)
    UNION
    SELECT unified_contact_id, 'slug ' || @slug(linkedin_url)
    FROM resolved_records WHERE length(@slug(linkedin_url)) > 2
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY link) AS hub FROM holdings
), edges AS (
    SELECT id AS here, hub AS there FROM spokes UNION SELECT hub, id FROM spokes
), reached (origin, id) AS (
    SELECT unified_contact_id, unified_contact_id FROM resolved_records
    WHERE unified_contact_id NOT IN (SELECT id FROM spokes WHERE hub < id)
    UNION
    SELECT origin, there FROM reached JOIN edges ON here = id WHERE origin < there
)
SELECT id AS unified_contact_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY id
