SELECT count(*) AS companies, count(*) FILTER (total_funding_usd > 0) AS funded,
       count(*) FILTER (is_profitable) AS profitable, count(*) FILTER (is_unicorn) AS unicorns,
       count(*) FILTER (is_soonicorn) AS soonicorns,
       count(*) FILTER (is_launchpad_winner) AS launchpad_winners
FROM described_companies
