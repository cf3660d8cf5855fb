WITH years AS (
    SELECT company_uuid, (year(s.as_of_date) - (month(s.as_of_date) < 4)::INT)::INT AS fiscal_year,
           s.total_revenue, s.profit_loss_for_the_period AS profit
    FROM company_master, unnest(statements) t(s) WHERE s.as_of_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_uuid, fiscal_year
        ORDER BY s.financial_type IS DISTINCT FROM 'Consolidated', s.as_of_date DESC,
                 s.total_revenue DESC NULLS LAST, profit DESC NULLS LAST) = 1
)
SELECT y.*, 100 * y.profit::DOUBLE / nullif(y.total_revenue, 0) AS net_margin_pct,
       100 * (y.total_revenue - p.total_revenue)::DOUBLE / nullif(p.total_revenue, 0)
           AS revenue_growth_pct,
       CASE WHEN y.total_revenue >= 1e10 THEN '1000Cr+' WHEN y.total_revenue >= 1e9 THEN '100-1000Cr'
            WHEN y.total_revenue >= 1e8 THEN '10-100Cr' WHEN y.total_revenue >= 1e7 THEN '1-10Cr'
            WHEN y.total_revenue < 1e7 THEN '<1Cr' END AS revenue_bucket
FROM years y
LEFT JOIN years p ON p.company_uuid = y.company_uuid AND p.fiscal_year = y.fiscal_year - 1
