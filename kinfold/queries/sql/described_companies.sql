WITH classified AS (
    SELECT company_uuid, @listed(s.sector) AS sectors, @listed(s.sub_sector) AS sub_sectors
    FROM company_master, unnest(sector_tags) t(s) GROUP BY company_uuid
), tagged AS (
    SELECT company_uuid, @listed(g.tag_name || ' (' || g.category || ')') AS tags,
           list(g.tag_name) AS tag_names, bool_or(g.category = 'Tracker') AS tracked
    FROM company_master, unnest(company_tags) t(g) WHERE g.status = 'active' GROUP BY company_uuid
), backed AS (
    SELECT company_uuid, @listed(i.name) AS investors, count(DISTINCT i.investor_uuid) AS backers
    FROM company_fundings, unnest(company_fundings.investors) t(i) GROUP BY company_uuid
)
SELECT dim_company.*, sectors, sub_sectors, tags,
       coalesce(list_contains(tag_names, 'Unicorn'), false) AS is_unicorn,
       coalesce(list_contains(tag_names, 'Soonicorn'), false) AS is_soonicorn,
       coalesce(list_contains(tag_names, 'Minicorn'), false) AS is_minicorn,
       coalesce(list_contains(tag_names, 'Launchpad'), false) AS is_launchpad_winner,
       coalesce(tracked, false) AS is_tracked, investors, coalesce(backers, 0) AS investor_count
FROM dim_company
LEFT JOIN classified USING (company_uuid)
LEFT JOIN tagged USING (company_uuid)
LEFT JOIN backed USING (company_uuid)
