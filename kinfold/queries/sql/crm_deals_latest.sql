SELECT object_id AS crm_deal_id, @property('dealname') AS deal_name,
       @property('dealstage') AS deal_stage, @amount(@trimmed(@property('amount'))) AS amount_inr,
       MAP {'true': true, 'false': false}[lower(@property('hs_is_closed'))] AS is_closed,
       MAP {'true': true, 'false': false}[lower(@property('hs_is_closed_won'))] AS is_closed_won,
       @api_time(@property('closedate')) AS close_date, modified_at,
       json_extract_string(body, '$.associations.contacts.results[*].id') AS contact_ids,
       json_extract_string(body, '$.associations.companies.results[*].id') AS company_ids
FROM crm_current_versions WHERE feed = 'crm_deals'
