SELECT company_uuid, name AS company_name, sector_tags,
       generate_subscripts(funding_rounds, 1) AS funding_no, unnest(funding_rounds, max_depth := 2)
FROM company_master
