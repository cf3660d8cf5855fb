SELECT bronze_table, coalesce(n, 0)::BIGINT AS row_count FROM (
    SELECT 'site_users' AS bronze_table, count(*) AS n FROM site_users
    UNION ALL SELECT 'site_users__meta', sum(len(meta)) FROM site_users
    UNION ALL SELECT 'form_defs', count(*) FROM form_defs
    UNION ALL SELECT 'form_entries', count(*) FROM form_entries
    UNION ALL SELECT 'form_entry_meta', count(*) FROM form_entry_meta
    UNION ALL SELECT 'company_master', count(*) FROM company_master
    UNION ALL SELECT 'company_master__funding_rounds', sum(len(funding_rounds)) FROM company_master
    UNION ALL SELECT 'company_master__statements', sum(len(statements)) FROM company_master
    UNION ALL SELECT 'company_master__headcounts', sum(len(headcounts)) FROM company_master
    UNION ALL SELECT 'company_master__web_traffic', sum(len(web_traffic)) FROM company_master
    UNION ALL SELECT 'company_master__sector_tags', sum(len(sector_tags)) FROM company_master
    UNION ALL SELECT 'company_master__company_tags', sum(len(company_tags)) FROM company_master
    UNION ALL SELECT 'people_profiles', count(*) FROM people_profiles
    UNION ALL SELECT 'people_profiles__jobs', sum(len(jobs)) FROM people_profiles
    UNION ALL SELECT 'people_profiles__education', sum(len(education)) FROM people_profiles)
