WITH backing AS (
    SELECT company_uuid, i.name, max(amount_raised_in_usd) AS largest
    FROM company_fundings, unnest(investors) t(i) WHERE i.name IS NOT NULL GROUP BY ALL
), backers AS (
    SELECT company_uuid, list(name ORDER BY largest DESC NULLS LAST, name)[:5] AS names
    FROM backing GROUP BY company_uuid
), terms AS (
    SELECT f.company_uuid, valuation_inr,
           list_max([i.name FOR i IN investors IF i.investor_uuid = lead_investor_uuid]) AS leader,
           rank() OVER (PARTITION BY f.company_uuid ORDER BY funding_date DESC NULLS LAST,
                        reported_at DESC NULLS LAST, record_id DESC) AS place
    FROM company_fundings f JOIN company_records USING (funding_uuid) WHERE kind = 'terms'
), latest AS (
    SELECT company_uuid,
           first(leader ORDER BY place, leader DESC) FILTER (leader IS NOT NULL) AS lead_investor,
           first(valuation_inr ORDER BY place) FILTER (valuation_inr > 0) AS valuation_inr
    FROM terms GROUP BY company_uuid
), raised AS (
    SELECT company_uuid, bool_or(regexp_matches(funding_type, '^Series [B-Z]')) AS late_series,
           list(funding_stage) AS stages
    FROM company_fundings GROUP BY company_uuid
), exits AS (
    SELECT company_uuid, list(exit_type) AS kinds,
           min(exit_date) FILTER (exit_type = 'ipo') AS ipo_date
    FROM company_records WHERE kind = 'exit' AND status = 'completed' GROUP BY company_uuid
)
SELECT company_uuid, coalesce(names, []) AS key_investors, lead_investor, valuation_inr,
       total_funding_usd > 6000000 OR coalesce(late_series, false) AS is_well_funded,
       coalesce(list_contains(kinds, 'ipo'), false) AS is_listed, ipo_date,
       CASE WHEN list_has_any(kinds, ['acquisition', 'shutdown']) THEN 'exited'
            WHEN is_listed THEN 'public' WHEN list_contains(stages, 'Late Stage') THEN 'mature'
            WHEN list_contains(stages, 'Growth Stage') THEN 'growth' ELSE 'early'
       END AS lifecycle_stage
FROM dim_company
LEFT JOIN backers USING (company_uuid) LEFT JOIN latest USING (company_uuid)
LEFT JOIN raised USING (company_uuid) LEFT JOIN exits USING (company_uuid)
