SELECT section, label, count(*) AS records, count(DISTINCT unified_contact_id) AS people
FROM (
    SELECT unified_contact_id,
           unnest(['source', 'matched_by', 'records_per_person', 'total']) AS section,
           unnest([source_system, matched_by, siblings::VARCHAR, 'all']) AS label
    FROM (
        SELECT *, count(*) OVER (PARTITION BY unified_contact_id) AS siblings
        FROM identity_resolution))
GROUP BY ALL
