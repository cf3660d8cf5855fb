SELECT i.investor_uuid, max(i.name) AS investor_name, company_uuid, company_name, funding_uuid,
       funding_date, funding_stage, funding_type, amount_raised_in_usd
FROM company_fundings, unnest(investors) t(i) WHERE i.investor_uuid IS NOT NULL
GROUP BY funding_no, 1, 3, 4, 5, 6, 7, 8, 9
