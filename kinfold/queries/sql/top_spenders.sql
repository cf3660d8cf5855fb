SELECT (row_number() OVER (ORDER BY c.total_revenue DESC, email))::INT AS spend_rank, email,
       first_name || ' ' || last_name AS contact_name, company_name, total_orders,
       round(c.total_revenue)::DECIMAL(28, 0) AS total_revenue, company_sectors
FROM wide_contacts c WHERE c.total_revenue > 0
QUALIFY spend_rank <= 20
