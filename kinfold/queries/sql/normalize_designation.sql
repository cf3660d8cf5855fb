SELECT user_id, @designation(billing_designation) AS designation FROM account_fields
