SELECT company_uuid, sector, last_funding_stage, total_revenue, count(*) OVER peers AS peer_count,
       median(total_revenue) OVER peers AS median_revenue,
       ['below', 'at', 'above'][sign(total_revenue - median(total_revenue) OVER peers) + 2]
           AS versus_median,
       rank() OVER (peers ORDER BY total_revenue DESC) AS revenue_rank
FROM dim_company
JOIN (SELECT DISTINCT company_uuid, s.sector FROM company_master, unnest(sector_tags) t(s))
    USING (company_uuid)
WHERE total_revenue IS NOT NULL AND sector IS NOT NULL
WINDOW peers AS (PARTITION BY sector, last_funding_stage)
