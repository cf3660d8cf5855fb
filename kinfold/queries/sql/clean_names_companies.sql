SELECT user_id,
       @clean_name(typed_first_name) AS first_name,
       @clean_name(typed_last_name) AS last_name,
       @clean_company(billing_company) AS company_name
FROM account_fields
