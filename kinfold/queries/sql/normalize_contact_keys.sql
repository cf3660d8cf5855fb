SELECT user_id,
       CASE WHEN @valid_email(@folded(user_email)) THEN @folded(user_email) END AS email,
       @phone(@meta('billing_phone')) AS phone,
       @fake_phone(phone) AS is_fake_phone,
       @slug(@meta('linkedin')) AS linkedin_slug
FROM site_users
