SELECT user_id, @city(billing_city) AS city, @state(billing_state) AS state,
       @country(billing_country) AS country
FROM account_fields
