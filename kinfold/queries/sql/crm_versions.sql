SELECT fetch_id, fetched_at, feed, body, @property('hs_object_id') AS object_id,
       @api_time(@property('createdate')) AS created_at,
       @api_time(@property(IF(feed = 'crm_contacts', '', 'hs_') || 'lastmodifieddate'))
           AS modified_at,
       coalesce(json_extract(body, 'archived')::VARCHAR = 'true', false) AS archived
FROM json_objects
WHERE feed IN ('crm_contacts', 'crm_companies', 'crm_deals') AND object_id IS NOT NULL
