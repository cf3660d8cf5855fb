WITH funding AS (
    SELECT company_uuid, sum(amount_raised_in_usd) AS usd, count(*) AS fundings,
           max(funding_date) AS last_funding_date,
           first(funding_stage ORDER BY funding_date DESC, funding_stage DESC NULLS LAST)
               FILTER (funding_date IS NOT NULL) AS last_funding_stage
    FROM company_fundings WHERE amount_raised_in_usd IS NOT NULL GROUP BY company_uuid
), accounts AS (
    SELECT DISTINCT ON (company_uuid)
           company_uuid, s.total_revenue, s.profit_loss_for_the_period AS profit
    FROM company_master, unnest(statements) t(s)
    ORDER BY s.financial_type IS DISTINCT FROM 'Consolidated', s.as_of_date DESC NULLS LAST,
             s.total_revenue DESC NULLS LAST, profit DESC NULLS LAST
), staff AS (
    SELECT DISTINCT ON (company_uuid) company_uuid, h.employee_count_number AS employee_count
    FROM company_master, unnest(headcounts) t(h) WHERE employee_count IS NOT NULL
    ORDER BY h.as_of_date DESC NULLS LAST, employee_count DESC
), traffic AS (
    SELECT DISTINCT ON (company_uuid) company_uuid, w.monthly_visits
    FROM company_master, unnest(web_traffic) t(w)
    ORDER BY w.as_of_date DESC NULLS LAST, w.monthly_visits DESC NULLS LAST
)
SELECT row_number() OVER (ORDER BY company_uuid) AS company_key, company_uuid,
       @clean_company(name) AS company_name,
       replace(replace(website, 'https://', ''), 'http://', '') AS domain,
       @city(c.city) AS city, @country(c.country) AS country,
       coalesce(usd, 0)::BIGINT AS total_funding_usd, coalesce(fundings, 0) AS total_funding_rounds,
       last_funding_date, last_funding_stage, total_revenue, profit,
       coalesce(profit > 0, false) AS is_profitable, employee_count, monthly_visits
FROM company_master c
LEFT JOIN funding USING (company_uuid)
LEFT JOIN accounts USING (company_uuid)
LEFT JOIN staff USING (company_uuid)
LEFT JOIN traffic USING (company_uuid)
WHERE name IS NOT NULL
