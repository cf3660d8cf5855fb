SELECT CASE WHEN funding_type IN ('Pre-Seed', 'Seed', 'Angel', 'Pre-Series A', 'Series A',
                                  'Series B', 'Series C', 'Private Equity') THEN 'Equity'
            WHEN funding_type IN ('Debt Financing', 'Venture Debt', 'Convertible Note') THEN 'Debt'
            WHEN funding_type = 'Mix of Debt & Equity' THEN 'Mixed'
            WHEN funding_type IN ('Bridge', 'Pre-IPO') THEN funding_type
            WHEN funding_type = 'Post-IPO Equity' THEN 'Post-IPO'
            WHEN funding_type IN ('Grant', 'Undisclosed') THEN 'Other'
            ELSE 'Unmapped' END AS category,
       year(funding_date)::INT AS funding_year, count(*) AS rounds,
       count(DISTINCT company_uuid) AS companies,
       coalesce(sum(amount_raised_in_usd), 0)::BIGINT AS total_usd
FROM company_fundings GROUP BY ALL
