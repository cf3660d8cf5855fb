SELECT response_id, form_name, company_name,
       'S' || nullif(regexp_extract(lower(form_name), 'season (\d+)', 1), '') AS season,
       @rupees(typed[1]) AS reported_revenue,
       @rupees(typed[2]) AS reported_funding,
       @rupees(typed[3]) AS reported_valuation,
       try_cast(regexp_extract(said['Team Size'], '^\d+$') AS BIGINT) AS team_size
FROM (
    SELECT *, [replace(lower(answer), ',', '') FOR answer IN [
        said['Revenue FY25'],
        coalesce(said['Funding'], said['Total Funding Raised']),
        coalesce(said['Valuation'], said['Current Valuation'])]] AS typed
    FROM survey_ingest LEFT JOIN survey_answer_maps USING (response_id))
WHERE form_name ILIKE '%application%'
