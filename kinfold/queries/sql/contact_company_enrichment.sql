SELECT contact_key, company_uuid, sectors AS company_sectors, sub_sectors AS company_sub_sectors,
       coalesce(total_funding_usd, 0) AS company_total_funding_usd,
       last_funding_stage AS company_last_funding_stage, total_revenue AS company_total_revenue,
       employee_count AS company_employee_count, investors AS company_investors,
       is_unicorn IS TRUE AS company_is_unicorn, is_soonicorn IS TRUE AS company_is_soonicorn,
       is_launchpad_winner IS TRUE AS company_is_launchpad_winner
FROM dim_contact c
LEFT JOIN company_master m ON @folded(m.name) = @folded(c.company_name)
LEFT JOIN described_companies USING (company_uuid)
QUALIFY row_number() OVER (
    PARTITION BY contact_key ORDER BY last_modified_date DESC NULLS LAST, company_uuid) = 1
