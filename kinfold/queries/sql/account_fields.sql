SELECT user_id, @folded(user_email) AS email, user_registered,
       @meta('first_name') AS typed_first_name, @meta('last_name') AS typed_last_name,
       @meta('billing_company') AS billing_company, @meta('billing_city') AS billing_city,
       @meta('billing_state') AS billing_state, @meta('billing_country') AS billing_country,
       @meta('billing_seniority') AS billing_seniority,
       @meta('billing_designation') AS billing_designation,
       @meta('company_function') AS company_function, @meta('company_type') AS company_type
FROM site_users
