WITH deals AS (
    SELECT i.investor_uuid, company_uuid, funding_no, company_name, sector_tags,
           amount_raised_in_usd, max(i.name) AS listed_name
    FROM company_fundings, unnest(investors) t(i) WHERE i.investor_uuid IS NOT NULL GROUP BY ALL
), sector_counts AS (
    SELECT investor_uuid, s.sector, count(DISTINCT (company_uuid, funding_no)) AS n
    FROM deals, unnest(sector_tags) t(s) WHERE s.sector IS NOT NULL GROUP BY ALL
)
SELECT investor_uuid, max(listed_name) AS investor_name, count(*) AS total_investments,
       coalesce(sum(amount_raised_in_usd), 0)::BIGINT AS total_capital_usd,
       count(DISTINCT company_uuid) AS portfolio_size,
       list_sort(list_distinct(list(company_name))) AS portfolio_companies,
       coalesce((SELECT list(sector ORDER BY n DESC, sector)[:3] FROM sector_counts s
                 WHERE s.investor_uuid = deals.investor_uuid), []) AS top_sectors
FROM deals GROUP BY investor_uuid
