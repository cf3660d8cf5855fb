SELECT segment, contact_key, email
FROM (
    SELECT contact_key, email,
           plus_expiry_date - DATE '2026-06-15' BETWEEN 0 AND 30 AS churn_risk,
           engagement_tier IN ('hot', 'engaged')
               AND coalesce(plus_expiry_date < DATE '2026-06-15', true) AS upsell,
           emails_bounced > 0 AND whatsapp_optin = 'Yes' AND phone IS NOT NULL AS channel_switch,
           lead_score > 70 AS hot_lead,
           combined_score > 0
               AND (rank() OVER (ORDER BY combined_score DESC) - 1) * 10 < count(*) OVER ()
               AS power_user
    FROM wide_contacts
) UNPIVOT (belongs FOR segment IN (churn_risk, upsell, channel_switch, hot_lead, power_user))
WHERE belongs
