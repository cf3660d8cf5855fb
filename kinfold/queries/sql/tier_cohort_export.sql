SELECT engagement_tier,
       (row_number() OVER (PARTITION BY engagement_tier ORDER BY email))::INT AS rank_in_tier, email,
       '{"engagement_tier_test":"' || engagement_tier || '"}' AS payload
FROM dim_contact JOIN engagement_scores USING (contact_key)
WHERE regexp_full_match(email, '[a-z0-9][a-z0-9._-]*@[a-z0-9][a-z0-9.-]*\.[a-z]{2,}')
QUALIFY rank_in_tier <= 5
