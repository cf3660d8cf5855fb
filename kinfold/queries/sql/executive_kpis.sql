SELECT count(*) AS total_contacts, count(*) FILTER (total_orders > 0) AS paying_contacts,
       count(*) FILTER (newsletters_subscribed > 0) AS newsletter_subscribers,
       round(sum(total_revenue))::DECIMAL(28, 0) AS total_revenue,
       round(sum(round(combined_score * 10)) / count(*)) / 10 AS avg_engagement,
       count(*) FILTER (email_reachability = 'reachable') AS reachable,
       count(*) FILTER (company_is_unicorn) AS unicorn_contacts,
       count(*) FILTER (company_is_soonicorn) AS soonicorn_contacts,
       count(*) FILTER (company_is_launchpad_winner) AS launchpad_contacts,
       count(*) FILTER (is_premier_alumni) AS premier_alumni,
       count(*) FILTER (is_investor) AS investors
FROM wide_contacts
