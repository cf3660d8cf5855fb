SELECT ranking,
       (row_number() OVER (PARTITION BY ranking ORDER BY amount DESC, company_key, label))::INT
           AS place,
       label, company_key, amount
FROM (
    SELECT 'sector_funding' AS ranking, label, NULL::BIGINT AS company_key,
           sum(total_funding_usd)::BIGINT AS amount
    FROM company_360, unnest(string_split(sectors, ', ')) t(label) GROUP BY label
    UNION ALL
    SELECT 'company_contacts', company_name, company_key, contacts_in_warehouse
    FROM company_360 WHERE contacts_in_warehouse > 0)
QUALIFY place <= 15
