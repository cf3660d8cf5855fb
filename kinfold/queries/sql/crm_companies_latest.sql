SELECT object_id AS crm_company_id, @trimmed(@property('name')) AS company_name,
       lower(company_name) AS name_lower, @folded(@property('domain')) AS domain,
       @property('industry') AS industry, @property('lifecyclestage') AS lifecycle_stage,
       @whole_number(@trimmed(@property('numberofemployees'))) AS employee_count,
       @whole_number(@trimmed(@property('founded_year'))) AS founded_year,
       @amount(@trimmed(@property('annualrevenue'))) AS annual_revenue, modified_at
FROM crm_current_versions WHERE feed = 'crm_companies'
