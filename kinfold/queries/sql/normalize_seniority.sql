SELECT user_id,
       coalesce(@seniority(billing_seniority), @seniority(billing_designation)) AS seniority
FROM account_fields
